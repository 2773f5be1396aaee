"""Teams of people who keep making titles together.

A team is a set of people that shares enough titles and to which nobody can be added without losing one of these titles.
People are put in order from those with few titles to those with many. Every team belongs to its first person, so each person's
titles can be searched on their own, and people behind very many titles have hardly any teams to themselves. A group that
is still too large for one task is divided by the team's next person, as often as needed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.plans.network import teams
from marquee.sources.storage import materialize, new_run_dir

# Different sets of people that one task looks through; larger groups are divided.
GROUP_ROWS = 10_000
# Ids follow their number of titles, in so many digits, so that they sort by it.
DIGITS = 12


def closed_sets(
    rows: Sequence[Sequence[str]], titles: Sequence[int], prefix: Sequence[str], min_people: int, min_titles: int
) -> Iterator[tuple[Sequence[str], int]]:
    """The teams that begin with ``prefix``, and their titles, from all sets of people that contain it.

    People are followed in order. A set to which an earlier person belongs too was found before, with that person.
    """
    holds: dict[str, int] = defaultdict(int)
    for at, row in enumerate(rows):
        for person in row:
            holds[person] |= 1 << at
    # Titles are added up bit by bit of their numbers, each for all rows at once.
    digits = [sum(1 << at for at, n in enumerate(titles) if n >> d & 1) for d in range(max(titles).bit_length())]

    def shared(among: int) -> int:
        return sum((among & rows_with).bit_count() << d for d, rows_with in enumerate(digits))

    def everywhere(among: int) -> list[str]:
        return [p for p in rows[(among & -among).bit_length() - 1] if holds[p] & among == among]

    everyone = (1 << len(rows)) - 1
    team = everywhere(everyone)
    if [p for p in team if p <= prefix[-1]] != list(prefix):
        return
    todo = [(everyone, team, prefix[-1], sorted(p for p in holds if p > prefix[-1]))]
    while todo:
        among, team, last, others = todo.pop()
        if len(team) >= min_people:
            yield team, shared(among)
        others = [p for p in others if p > last and shared(holds[p] & among) >= min_titles]
        for person in others:
            if person not in team:
                fewer = holds[person] & among
                larger = everywhere(fewer)
                if [p for p in larger if p < person] == [p for p in team if p < person]:
                    todo.append((fewer, larger, person, others))


def frequent_teams(
    crew: DataFrame, min_people: int = 3, min_titles: int = 3, unique_keys: bool = False, group_rows: int = GROUP_ROWS
) -> DataFrame:
    """All teams of at least ``min_people`` people who share at least ``min_titles`` titles, however large they are.

    ``team`` lists the ids in order, ``people`` is their number and ``titles`` how many titles they share. People with fewer
    titles can't be in a team and are left out at the start.
    """
    spark = crew.sparkSession
    together = teams(crew, unique_keys)
    seats = together.select("team", "titles", F.explode("members").alias("nconst"))
    frequent = seats.groupBy("nconst").agg(F.sum("titles").alias("all")).filter(F.col("all") >= min_titles)
    person = F.concat(F.lpad(F.col("all").cast("string"), DIGITS, "0"), "nconst")
    rows = seats.join(frequent, "nconst").groupBy("team", "titles").agg(F.array_sort(F.collect_list(person)).alias("members"))
    rows = rows.filter(F.size("members") >= min_people).groupBy("members").agg(F.sum("titles").alias("titles"))
    groups = rows.select(F.explode(F.slice("members", F.lit(1), F.size("members") - min_people + 1)).alias("first"), "members", "titles")
    groups = materialize(groups.select(F.array("first").alias("prefix"), "members", "titles"), "write")

    def search(group: pd.DataFrame) -> pd.DataFrame:
        found = closed_sets([list(m) for m in group["members"]], group["titles"].tolist(), list(group["prefix"].iloc[0]), min_people, min_titles)
        return pd.DataFrame(found, columns=["members", "titles"])

    folder, schema = new_run_dir(spark, "teams"), "members array<string>, titles long"
    spark.createDataFrame([], schema).write.mode("append").parquet(folder)
    while not groups.isEmpty():
        sizes = groups.groupBy("prefix").agg(F.count(F.lit(1)).alias("rows"), F.sum("titles").alias("all")).filter(F.col("all") >= min_titles)
        sizes = materialize(sizes, "write")
        small = groups.join(sizes.filter(F.col("rows") <= group_rows), "prefix", "left_semi")
        small.groupBy("prefix").applyInPandas(search, schema).write.mode("append").parquet(folder)
        large = groups.join(sizes.filter(F.col("rows") > group_rows), "prefix")
        _whole_prefixes(large, min_people).write.mode("append").parquet(folder)
        groups = materialize(_divided(large, min_people), "write")
    ids = F.array_sort(F.transform("members", lambda p: F.substring(p, F.lit(DIGITS + 1), F.length(p))))
    found = spark.read.schema(schema).parquet(folder)
    return found.select(F.array_join(ids, ",").alias("team"), F.size("members").alias("people"), "titles")


def _whole_prefixes(large: DataFrame, min_people: int) -> DataFrame:
    """The prefixes of divided groups that are teams themselves: nobody else is part of all their titles."""
    enough = large.filter(F.size("prefix") >= min_people).select("prefix", "all", "titles", F.explode("members").alias("person"))
    present = enough.groupBy("prefix", "all", "person").agg(F.sum("titles").alias("present")).filter(F.col("present") == F.col("all"))
    always = present.groupBy("prefix", "all").agg(F.count(F.lit(1)).alias("people"))
    return always.filter(F.col("people") == F.size("prefix")).select(F.col("prefix").alias("members"), F.col("all").alias("titles"))


def _divided(large: DataFrame, min_people: int) -> DataFrame:
    """Each row of a large group once for each person who can follow its prefix in a team."""
    later = F.filter("members", lambda p: p > F.element_at("prefix", -1))
    # After the next person there must be enough others left.
    last = F.size(later) - F.greatest(min_people - F.size("prefix") - 1, F.lit(0))
    following = large.select("prefix", "members", "titles", F.explode(F.slice(later, F.lit(1), F.greatest(last, F.lit(0)))).alias("next"))
    return following.select(F.concat("prefix", F.array("next")).alias("prefix"), "members", "titles")
