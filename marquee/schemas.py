"""Names and types of the four catalogue tables.

Every raw table is read as text: each column is a string holding the field
exactly as the source file had it. Typed tables are produced by the loaders in
``marquee.sources.loaders``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

TITLE_BASICS = "title_basics"
TITLE_RATINGS = "title_ratings"
TITLE_CREW = "title_crew"
NAME_BASICS = "name_basics"

TABLES = (TITLE_BASICS, TITLE_RATINGS, TITLE_CREW, NAME_BASICS)

# Column names of each table, in source file order.
RAW_COLUMNS = {
    TITLE_BASICS: (
        "tconst",
        "titleType",
        "primaryTitle",
        "originalTitle",
        "isAdult",
        "startYear",
        "endYear",
        "runtimeMinutes",
        "genres",
    ),
    TITLE_RATINGS: ("tconst", "averageRating", "numVotes"),
    TITLE_CREW: ("tconst", "directors", "writers"),
    NAME_BASICS: (
        "nconst",
        "primaryName",
        "birthYear",
        "deathYear",
        "primaryProfession",
        "knownForTitles",
    ),
}

# File names used by the published tab-separated dumps.
TSV_FILE_NAMES = {
    TITLE_BASICS: "title.basics.tsv",
    TITLE_RATINGS: "title.ratings.tsv",
    TITLE_CREW: "title.crew.tsv",
    NAME_BASICS: "name.basics.tsv",
}

# The key column of each table is its first column.
KEY_COLUMN = {table: columns[0] for table, columns in RAW_COLUMNS.items()}

# Fields that must be present in a strictly valid row, besides the key.
REQUIRED_COLUMNS = {
    TITLE_BASICS: ("tconst", "isAdult"),
    TITLE_RATINGS: ("tconst", "averageRating", "numVotes"),
    TITLE_CREW: ("tconst",),
    NAME_BASICS: ("nconst",),
}

# Fields holding integers.
INTEGER_COLUMNS = {
    TITLE_BASICS: ("isAdult", "startYear", "endYear", "runtimeMinutes"),
    TITLE_RATINGS: ("numVotes",),
    TITLE_CREW: (),
    NAME_BASICS: ("birthYear", "deathYear"),
}

# Fields holding a rating with at most one decimal.
RATING_COLUMNS = {
    TITLE_BASICS: (),
    TITLE_RATINGS: ("averageRating",),
    TITLE_CREW: (),
    NAME_BASICS: (),
}

# Fields holding a comma-separated list.
LIST_COLUMNS = {
    TITLE_BASICS: ("genres",),
    TITLE_RATINGS: (),
    TITLE_CREW: ("directors", "writers"),
    NAME_BASICS: ("primaryProfession", "knownForTitles"),
}

RATING_TYPE = DecimalType(3, 1)


def raw_schema(table: str) -> StructType:
    """All-text schema of a raw table."""
    return StructType([StructField(c, StringType(), True) for c in RAW_COLUMNS[table]])
