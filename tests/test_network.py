"""Distance, influence and circles on random networks, against plain versions that hold everything in memory."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from marquee.operators import passing
from marquee.plans.network import _with_bounds, crew_circles, crew_influence, degrees_of_separation

CREW = "tconst string, directors array<string>, writers array<string>"
PEOPLE = [("p01", "Ada"), ("p01", "Ada"), ("p02", None), ("p04", " Bo")]


def random_crew(seed, people=40, titles=45):
    """Made-up titles: one busy person, repeated rows, people in both roles, missing lists and people on their own."""
    draw = random.Random(seed)
    ids = [f"p{i:02}" for i in range(people)]
    rows = [("t0", None, None), ("t00", [], ["alone"])]
    for t in range(1, titles):
        near = draw.randrange(people)
        crew = [ids[(near + draw.randrange(4)) % people] for _ in range(draw.choice([1, 1, 2, 3, 5]))]
        if t % 5 == 0:
            crew.append("p01")
        cut = draw.randrange(len(crew) + 1)
        rows.append((f"t{t}", crew[:cut] or None, crew[cut - 1 :]))
    return rows + draw.sample(rows, 5)


def members(rows):
    return {t: set(d or []) | set(w or []) for t, d, w in rows}


def tables(spark, rows):
    return spark.createDataFrame(rows, CREW), spark.createDataFrame(PEOPLE, "nconst string, primaryName string")


@pytest.mark.parametrize("seed", [1, 2])
def test_degrees_match_a_plain_search(spark, seed):
    rows = random_crew(seed)
    titles = defaultdict(set)
    for t, crew in members(rows).items():
        for person in crew:
            titles[person].add(t)
    start = min(titles, key=lambda p: (-len(titles[p]), p))
    expected, latest = {start: 0}, [start]
    while latest:
        met = {q for p in latest for t in titles[p] for q in members(rows)[t]} - expected.keys()
        expected.update(dict.fromkeys(met, max(expected.values()) + 1))
        latest = met
    found = degrees_of_separation(*tables(spark, rows)).collect()
    assert {r.nconst: r.degree for r in found} == expected and len(found) == len(expected)
    assert {r.name for r in found if r.nconst not in ("p01", "p04")} <= {None}


def test_degrees_along_a_chain_of_thirty(spark):
    rows = [(f"t{i}", [f"p{i:02}"], [f"p{i + 1:02}"]) for i in range(29)] + [("x", ["p00"], None)] * 2 + [("y", ["far"], ["away"])]
    found = {r.nconst: (r.name, r.degree) for r in degrees_of_separation(*tables(spark, rows)).collect()}
    # p00 to p28 have two titles each, so the lowest id is the start.
    assert found == {f"p{i:02}": ({1: "Ada", 4: " Bo"}.get(i), i) for i in range(30)}


def test_no_titles(spark):
    crew, names = tables(spark, [("t0", None, None)])
    assert [f(crew, names).collect() for f in (degrees_of_separation, crew_influence, crew_circles)] == [[], [], []]


@pytest.mark.parametrize("seed", [3, 4])
def test_influence_matches_the_dense_solution(spark, seed):
    rows = random_crew(seed)
    teams = [sorted(m) for m in members(rows).values() if m]
    people = sorted(set().union(*teams))
    at, n = {p: i for i, p in enumerate(people)}, len(people)
    shared = {p: [t for t in teams if p in t and len(t) > 1] for p in people}
    gives = np.zeros((n, n))
    for p in people:
        if not shared[p]:
            gives[at[p]] = 1 / n
        for team in shared[p]:
            for q in team:
                if q != p:
                    gives[at[p], at[q]] += 1 / len(shared[p]) / (len(team) - 1)
    expected = np.linalg.solve(np.eye(n) - 0.85 * gives.T, np.full(n, 0.15 / n))
    found = {r.nconst: r.influence for r in crew_influence(*tables(spark, rows)).collect()}
    assert found.keys() == at.keys() and sum(found.values()) == pytest.approx(1, abs=1e-5)
    assert all(found[p] == pytest.approx(expected[at[p]], rel=1e-4) for p in people)


@pytest.mark.parametrize("seed", [5, 6])
def test_levels_match_plain_peeling(spark, seed):
    rows = random_crew(seed, titles=70)
    near = {p: set() for m in members(rows).values() for p in m}
    for crew in members(rows).values():
        for a, b in combinations(crew, 2):
            near[a].add(b)
            near[b].add(a)
    left, level, expected = {p: set(q) for p, q in near.items()}, 0, {}
    while left:
        weakest = min(left, key=lambda p: len(left[p]))
        level = max(level, len(left[weakest]))
        expected[weakest] = (len(near[weakest]), level)
        for other in left.pop(weakest):
            left[other].discard(weakest)
    found = crew_circles(*tables(spark, rows)).collect()
    assert {r.nconst: (r.colleagues, r.level) for r in found} == expected and len(found) == len(expected)


def test_links_that_cannot_change_a_level_are_left_out(spark):
    """Only person 3 has an open level; 1 is sure to count for it, 2 has no say, and 4 may count."""
    state = spark.createDataFrame([(1, 5, 5), (2, 1, 1), (3, 2, 4), (4, 3, 3)], "person long, least int, level int")
    links = spark.createDataFrame([(1, 2), (1, 3), (2, 3), (3, 4)], "one long, other long")
    assert sorted(map(tuple, _with_bounds(links, state).collect())) == [(3, 1, 4, 4, True), (3, 4, 4, 3, False)]


def test_numbers_pass_between_many_parts(spark, monkeypatch):
    """However people and teams are divided, the answers are the same."""
    crew, names = tables(spark, random_crew(7))
    whole = [{r.nconst: r[2] for r in f(crew, names).collect()} for f in (degrees_of_separation, crew_influence)]
    monkeypatch.setattr(passing, "SEATS_PER_PART", 40)
    degrees, influence = [{r.nconst: r[2] for r in f(crew, names).collect()} for f in (degrees_of_separation, crew_influence)]
    assert degrees == whole[0] and influence == pytest.approx(whole[1], rel=1e-5)


def test_a_person_costs_one_number_for_each_part_of_the_teams(spark):
    """Someone with thirty teams in one part sends a single number there, and gets one back."""
    teams = spark.createDataFrame([(["busy", f"p{i:02}"], 1) for i in range(30)], "members array<string>, titles long")
    network = passing.Network(teams)
    ((part, people),) = network.people.collect()
    sent = list(passing._hand_out(part, people, np.ones(31)))
    assert [len(values) for _, (_, values) in sent] == [31]
    ((_, (_, back)),) = passing._add_up((0, (network.teams.values().collect(), [sent[0][1]])))
    assert back.tolist() == [60.0] + [2.0] * 30
    network.release()
