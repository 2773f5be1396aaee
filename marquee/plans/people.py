"""Answers that name people: the sheet of each title and everyone's closest collaborator.

A few people are behind a large part of all credits. Wherever credits meet the people table, the most frequent
ids are looked up in a small broadcast table, and only the others are shuffled by person.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.dedupe import distinct_by_key, unique
from marquee.plans.catalogue import Catalogue
from marquee.plans.crew import crew_member_pairs, title_crew_members
from marquee.sources.storage import materialize

# So many ids are looked up by broadcast. Anyone else has less than this fraction of all rows.
FREQUENT_PEOPLE = 1000


def with_names(rows: DataFrame, key: str, names: DataFrame, as_name: str, frequent: int = FREQUENT_PEOPLE) -> DataFrame:
    """``rows`` with the name of the person whose id is in ``key``, null for people without a name.

    ``rows`` is read three times, so it should be cheap to compute or written already.
    """
    people = names.select(F.col("nconst").alias(key), F.col("primaryName").alias(as_name)).filter(F.col(as_name).isNotNull())
    counts = rows.groupBy(key).count()
    top = materialize(counts.orderBy(F.desc("count"), key).limit(frequent).select(key), "write")
    top_people = distinct_by_key(people.join(F.broadcast(top), key, "left_semi"), key)
    often = rows.join(F.broadcast(top.join(top_people, key, "left")), key)
    seldom = rows.join(F.broadcast(top), key, "left_anti").join(distinct_by_key(people, key), key, "left")
    return often.unionByName(seldom)


def title_sheet(catalogue: Catalogue) -> DataFrame:
    """One row per title: its facts, rating and the names of its directors and writers in list order.

    People without a name are left out. A list is null where the title has none, and empty if nobody in it has a
    name. Someone listed twice is named once, at the first place.
    """
    unique_keys = catalogue.unique_keys
    titles = catalogue.title_basics.select("tconst", "titleType", "primaryTitle", "startYear", "genres")
    ratings = catalogue.title_ratings.select("tconst", "averageRating", "numVotes")
    crew = unique(catalogue.title_crew.select("tconst", "directors", "writers"), "tconst", unique_keys)
    members = with_names(crew_member_pairs(crew, unique_keys=True), "nconst", catalogue.name_basics, "name")
    named = members.filter(F.col("name").isNotNull()).groupBy("tconst")
    known = named.agg(F.map_from_entries(F.collect_list(F.struct("nconst", "name"))).alias("known"))

    def names_of(role: str):
        known_names = F.transform(F.array_distinct(role), lambda person: F.col("known")[person])
        nobody = F.when(F.col(role).isNotNull(), F.array().cast("array<string>"))
        return F.when(F.col("known").isNull(), nobody).otherwise(F.array_compact(known_names)).alias(role)

    return (
        unique(titles, "tconst", unique_keys)
        .join(unique(ratings, "tconst", unique_keys), "tconst", "left")
        .join(crew, "tconst", "left")
        .join(known, "tconst", "left")
        .select(*titles.columns, "averageRating", "numVotes", names_of("directors"), names_of("writers"))
    )


def closest_collaborators(crew: DataFrame, names: DataFrame, unique_keys: bool = False) -> DataFrame:
    """Per director or writer, the person with whom they share the most titles; ties go to the lowest id.

    People meet within one title's crew list only, and shared titles are counted before they are shuffled.
    """
    teams = title_crew_members(crew, unique_keys).filter(F.size("members") > 1)
    pairs = teams.select(F.explode("members").alias("nconst"), "members").select(
        "nconst", F.explode("members").alias("collaborator")
    )
    shared = pairs.filter("nconst != collaborator").groupBy("nconst", "collaborator").count()
    best = shared.groupBy("nconst").agg(F.min(F.struct((-F.col("count")).alias("order"), "collaborator")).alias("best"))
    closest = best.select("nconst", F.col("best.collaborator"), (-F.col("best.order")).alias("shared_titles"))
    closest = materialize(closest, "write")
    named = with_names(with_names(closest, "collaborator", names, "collaborator_name"), "nconst", names, "name")
    return named.select("nconst", "name", "collaborator", "collaborator_name", "shared_titles")
