"""Teams against all intersections of made-up crews."""

import random

import pytest
from pyspark.sql import functions as F

from marquee.plans.frequent import frequent_teams

CREW = "tconst string, directors array<string>, writers array<string>"


def plain_teams(crews, min_people, min_titles):
    """Every set of people that some titles have in common, found by intersecting until nothing new comes up."""
    sets = {frozenset(c) for c in crews}
    todo = list(sets)
    while todo:
        one = todo.pop()
        for crew in crews:
            both = one & crew
            if len(both) >= min_people and both not in sets:
                sets.add(both)
                todo.append(both)
    counts = {s: sum(s <= c for c in crews) for s in sets if len(s) >= min_people}
    return {(",".join(sorted(s)), len(s), n) for s, n in counts.items() if n >= min_titles}


@pytest.mark.parametrize("group_rows", [10_000, 4, 0])
@pytest.mark.parametrize("seed, min_people, min_titles", [(1, 3, 3), (2, 2, 4), (3, 1, 3)])
def test_teams_match_all_intersections(spark, seed, min_people, min_titles, group_rows):
    draw = random.Random(seed)
    people = [f"nm{i}" for i in range(14)]
    rows = []
    for t in range(70):
        at = draw.randrange(14)
        crew = {"nm1"} if t % 3 == 0 else set()
        crew |= {people[(at + draw.randrange(6)) % 14] for _ in range(draw.randint(0, 7))}
        crew = draw.sample(sorted(crew), len(crew))
        rows.append((f"t{t}", crew[:2] or None, crew[1:]))
    rows += [(f"e{t}", ["x", "y"], ["z", "x", "q"] if t else ["z"]) for t in range(5)] + rows[:9]
    found = frequent_teams(spark.createDataFrame(rows, CREW), min_people, min_titles, group_rows=group_rows).collect()
    crews = [frozenset((d or []) + w) for _, d, w in dict((r[0], r) for r in rows).values()]
    assert set(map(tuple, found)) == plain_teams(crews, min_people, min_titles)
    assert len(found) == len(set(found)) > 5


def test_a_large_team_is_one_row(spark):
    crew = spark.range(4).select(F.concat(F.lit("t"), "id").alias("tconst"), F.transform(F.sequence(F.lit(100), F.lit(219)), lambda i: F.concat(F.lit("nm"), i)).alias("directors"), F.lit(None).cast("array<string>").alias("writers"))
    assert [(r.people, r.titles) for r in frequent_teams(crew).collect()] == [(120, 4)]
    assert frequent_teams(crew.limit(2)).collect() == []
