"""The network of people who make titles together: distance, influence and tight circles.

People are linked by titles. Many titles have the same people behind them, such as the episodes of a series, so
each set of people is kept once with the number of its titles. All questions are answered in rounds over these
teams. Each round is written to the shared folder before the next, and rounds end when a test on the
result says so.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from marquee.operators.joins import attach_names
from marquee.operators.passing import Network, People
from marquee.plans.crew import title_crew_members
from marquee.sources.storage import materialize


def teams(crew: DataFrame, unique_keys: bool = False) -> DataFrame:
    """(team, members, titles): each set of people who direct or write titles together, written once.

    ``members`` is in order of ids and ``titles`` is the number of titles with exactly these people.
    """
    members = title_crew_members(crew, unique_keys).select(F.array_sort("members").alias("members"))
    counted = members.filter(F.size("members") > 0).groupBy("members").agg(F.count(F.lit(1)).alias("titles"))
    return materialize(counted.select(F.monotonically_increasing_id().alias("team"), "*"), "write")


# ---------------------------------------------------------------------------
# Distance


def degrees_of_separation(crew: DataFrame, names: DataFrame, unique_keys: bool = False) -> DataFrame:
    """How many shared titles separate everyone from the person with the most titles (on a tie, the lowest id).

    A breadth-first search: in each round the people reached last pass a mark on to their teams, which reaches everyone in them.
    People whom no chain of titles connects with the start have no row.
    """
    network = Network(teams(crew, unique_keys))

    def busiest(ids: list[str], people: People) -> tuple[float, str]:
        first = int(np.argmax(people.titles))
        return -people.titles[first], ids[first]

    known = network.ids.join(network.people).values()
    start = known.filter(lambda both: both[0]).map(lambda both: busiest(*both)).fold((0.0, ""), min)[1]
    starts = network.ids.mapValues(lambda ids: np.array([0.0 if i == start else np.nan for i in ids]))

    def take(people: People, degrees: np.ndarray, marks: np.ndarray, degree: int) -> tuple[np.ndarray, int]:
        new = np.isnan(degrees) & (marks > 0)
        return np.where(new, float(degree), degrees), int(new.sum())

    # The degree of people not yet reached is NaN.
    degrees = network.rounds(starts, lambda degrees, degree: (degrees == degree - 1).astype(float), take, until=0)
    found = network.table(degrees, "degree")
    network.release()
    return attach_names(found, names).select("nconst", "name", F.col("degree").cast("int").alias("degree"))


# ---------------------------------------------------------------------------
# Influence


def crew_influence(
    crew: DataFrame, names: DataFrame, passed_on: float = 0.85, tolerance: float = 1e-5, unique_keys: bool = False
) -> DataFrame:
    """Each person's share of all influence, which adds up to 1.

    Everyone begins with the same small part, 1 - ``passed_on`` of an equal share, and hands ``passed_on`` of their
    whole influence to the people they work with: equally to their shared titles, and in each equally to the others.
    People without shared titles give theirs equally to all.

    What passes between two people is the same both ways relative to their numbers of shared titles. For such weights,
    steps that lean on the two rounds before (Chebyshev's) need about a quarter of the rounds that plain
    passing on needs. Rounds end once nobody's influence changes by more than the fraction ``tolerance``.
    """
    network = Network(teams(crew, unique_keys))
    numbers = network.people.values().map(lambda people: np.array([len(people.shared), np.count_nonzero(people.shared == 0)]))
    everyone, alone = numbers.fold(np.zeros(2), np.add).tolist()
    # What each person has before anything is received, with the equal parts from people who work alone.
    own = (1 - passed_on) / (everyone - passed_on * alone) if everyone else 0.0

    def begin(people: People) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Influence for each shared title now and one round before, and what is received at that."""
        nothing = np.zeros(len(people.shared))
        return np.where(people.shared > 0, 1 / everyone / np.maximum(people.shared, 1), own), nothing, nothing

    def take(people: People, now: tuple, change: np.ndarray, done: int) -> tuple[tuple, float]:
        part, before, received = now
        received = received + change
        after = (own + passed_on * (received - people.weights * part)) / np.maximum(people.shared, 1)
        after = before + _lean(passed_on, done) * (after - before)
        return (after, part, received), float(np.max(np.abs(after / part - 1), initial=0))

    state = network.rounds(network.people.mapValues(begin), lambda now, _: now[0] - now[1], take, until=tolerance)
    influence = network.people.join(state).mapValues(lambda both: both[1][0] * np.maximum(both[0].shared, 1))
    found = network.table(influence, "influence")
    network.release()
    return attach_names(found, names).select("nconst", "name", "influence")


def _lean(passed_on: float, done: int) -> float:
    """How far a round goes from the one before the last towards what is received."""
    lean = 1.0
    for i in range(1, done):
        lean = 1 / (1 - passed_on**2 * lean / (2 if i == 1 else 4))
    return lean


# ---------------------------------------------------------------------------
# Circles


def _largest_level(levels: str) -> Column:
    """The largest k such that at least k colleagues have a level of k or more; ``levels`` counts them by level."""
    order = F.reverse(F.array_sort(levels))
    start = F.struct(F.lit(0).cast("bigint").alias("seen"), F.lit(0).alias("best"))

    def add(so_far: Column, at: Column) -> Column:
        seen = so_far["seen"] + at["people"]
        return F.struct(seen.alias("seen"), F.greatest(so_far["best"], F.least(seen, at["level"]).cast("int")).alias("best"))

    return F.aggregate(order, start, add)["best"]


def _with_bounds(links: DataFrame, state: DataFrame) -> DataFrame:
    """(person, colleague, level, reached, sure) for the links that can still decide a person's level, in both directions.

    A level lies between ``least`` and ``level``. Where these are equal it is known. A colleague whose level can't be above
    a person's least one has no say in it, and one whose least level reaches the person's is ``sure`` to count.
    """
    for end in ("one", "other"):
        bounds = state.select(F.col("person").alias(end), F.struct(F.col("person").alias("id"), "least", "level").alias(f"{end}_end"))
        links = links.join(bounds, end)
    ways = F.array(*[F.struct(F.col(a).alias("own"), F.col(b).alias("far")) for a, b in [("one_end", "other_end"), ("other_end", "one_end")]])
    links = links.select(F.explode(ways).alias("link")).select("link.*").filter("own.least < own.level and own.least < far.level")
    return links.select(
        F.col("own.id").alias("person"),
        F.col("far.id").alias("colleague"),
        F.col("own.level").alias("level"),
        F.least("own.level", "far.level").alias("reached"),
        (F.col("far.least") >= F.col("own.level")).alias("sure"),
    )


def _lowered(state: DataFrame, reached: DataFrame) -> tuple[DataFrame, bool]:
    """``state`` with each level lowered to what the colleagues in ``reached`` (person, level, people) allow, and whether any fell."""
    counts = reached.groupBy("person", "level").agg(F.sum("people").alias("people"))
    levels = counts.groupBy("person").agg(F.collect_list(F.struct("level", "people")).alias("levels"))
    now = F.greatest("least", F.coalesce(_largest_level("levels"), F.lit(0)))
    fallen = state.join(levels, "person", "left").select("person", "least", "level", now.alias("now"))
    seen = Observation()
    fallen = fallen.observe(seen, F.count_if(F.col("now") < F.col("level")).alias("fallen"))
    lowered = materialize(fallen.select("person", "least", F.col("now").alias("level")), "write")
    return lowered, bool(seen.get["fallen"])


def crew_circles(crew: DataFrame, names: DataFrame, unique_keys: bool = False) -> DataFrame:
    """Everyone's number of colleagues, and the largest k for which they are in a group of people with k colleagues in it.

    Levels begin at the number of colleagues. In each round a level falls to the largest k that k colleagues reach
    at that time, until none falls any more. That gives the same levels as removing weakly linked people again and again.

    Nobody's level is below the number of others in their largest team. After one round over all links, this settles most
    levels, and later rounds need only the few links that can still change one.
    """
    together = teams(crew, unique_keys)
    seats = together.select("team", F.size("members").alias("size"), F.explode("members").alias("nconst"))
    people = seats.groupBy("nconst").agg((F.max("size") - 1).alias("least"))
    people = materialize(people.select(F.monotonically_increasing_id().alias("person"), "nconst", "least"), "write")
    numbered = seats.filter("size > 1").join(people, "nconst").groupBy("team").agg(F.array_sort(F.collect_list("person")).alias("members"))
    # Each two colleagues are one link, from the lower number to the higher.
    links = numbered.select("members", F.posexplode("members").alias("at", "one"))
    links = links.select("one", F.explode(F.slice("members", F.col("at") + 2, F.size("members"))).alias("other")).distinct()
    links = materialize(links, "write")
    counts = links.select(F.explode(F.array("one", "other")).alias("person")).groupBy("person").agg(F.count("*").alias("colleagues"))
    counts = materialize(people.join(counts, "person", "left").withColumn("colleagues", F.coalesce("colleagues", F.lit(0))), "write")
    state = counts.select("person", "least", F.col("colleagues").cast("int").alias("level"))

    one = F.lit(1).alias("people")
    state, falling = _lowered(state, _with_bounds(links, state).select("person", F.col("reached").alias("level"), one))
    near = materialize(_with_bounds(links, state), "write")
    sure = materialize(near.filter("sure").groupBy("person", "level").agg(F.count("*").alias("people")), "write")
    unsure = near.filter("not sure").select("person", "colleague")
    while falling:
        levels = state.select(F.col("person").alias("colleague"), "level")
        state, falling = _lowered(state, unsure.join(levels, "colleague").select("person", "level", one).unionByName(sure))
    found = counts.select("person", "nconst", "colleagues").join(state, "person")
    return attach_names(found, names).select("nconst", "name", "colleagues", "level")
