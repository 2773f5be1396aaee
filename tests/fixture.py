"""A hand-sized catalogue whose answers are worked out by hand.

Each title exercises one rule: period and threshold boundaries, repeated
genres and directors, missing lists, unknown or unnamed people, namesakes and
a rating without a title. Values are invented for the tests.
"""

from __future__ import annotations

N = "\\N"

# tconst, titleType, startYear, genres, averageRating, numVotes, directors, writers
# None in the rating columns means the title has no ratings row; a tconst of
# t99 has no titles row.
TITLES = [
    ("t01", "movie", "1990", "Drama,Comedy", "9.0", "10000", "n1,n2", "n1"),
    ("t02", "tvSeries", "2000", "Drama,Drama", "8.6", "20000", "n1,n4", N),
    ("t03", "movie", "2001", "Drama", "8.5", "50000", "n2", "n3"),
    ("t04", "movie", "2010", "Drama,Action", "5.0", "1000", N, "n3"),
    ("t05", "movie", "2015", "Drama,Action,Comedy", "9.0", "9999", "n2", "n2,n3"),
    ("t06", "tvSeries", "2016", "Drama,Action,Comedy,Sci-Fi", "9.2", "10000", "n1,n4,n9", "n5"),
    ("t07", "short", "2017", "Drama,Action,Comedy,Sci-Fi", "8.8", "30000", "n3,n3,n4,n9", "n5"),
    ("t08", "movie", "2018", "Drama,Action,Comedy,Sci-Fi", "7.0", "1000", N, N),
    ("t09", "tvEpisode", "2019", "Comedy,Sci-Fi", "9.4", "10000", "n3,n9", "n6"),
    ("t10", "movie", "2020", "Horror", None, None, N, N),
    ("t11", "movie", N, "Drama", "9.6", "15000", "n2", N),
    ("t12", "movie", "1995", N, None, None, "n6", "n5"),
    ("t13", "movie", "1999", "Western", None, None, N, N),
    ("t14", "short", "2011", "Sci-Fi", "9.9", "100", N, N),
]
ORPHAN_RATING = ("t99", "9.0", "10000", "n2", N)

# nconst, primaryName (None: missing name). n9 has no row.
PEOPLE = [("n1", "Ann Lee"), ("n2", "Bo Kim"), ("n3", "Cy Ôno"), ("n4", N), ("n5", "Ann Lee"), ("n6", "Di Fox")]


def raw_rows(copies: int = 1):
    """The four raw tables as lists of text tuples, header lines included."""
    basics = [("tconst", "titleType", "primaryTitle", "originalTitle", "isAdult", "startYear", "endYear",
               "runtimeMinutes", "genres")]
    ratings = [("tconst", "averageRating", "numVotes")]
    crew = [("tconst", "directors", "writers")]
    names = [("nconst", "primaryName", "birthYear", "deathYear", "primaryProfession", "knownForTitles")]
    for _ in range(copies):
        for t, kind, year, genres, rating, votes, directors, writers in TITLES:
            basics.append((t, kind, f"Title {t}", f"Title {t}", "0", year, N, N, genres))
            if rating is not None:
                ratings.append((t, rating, votes))
            crew.append((t, directors, writers))
        t, rating, votes, directors, writers = ORPHAN_RATING
        ratings.append((t, rating, votes))
        crew.append((t, directors, writers))
        for nconst, name in PEOPLE:
            names.append((nconst, name, N, N, "director,writer", "t01"))
    return {"title_basics": basics, "title_ratings": ratings, "title_crew": crew, "name_basics": names}
