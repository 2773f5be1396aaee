"""Refreshing a small made-up catalogue."""

from marquee.plans.catalogue import Catalogue
from marquee.schemas import RAW_COLUMNS
from marquee.sources.refresh import refresh_catalogue

N = "\\N"
OLD = {
    "title_basics": [("t1", "movie", "A", N, "0", "2000", N, N, "Drama"), ("t2", "movie", "B", None, "0", "2001", "", None, None), ("t3", "short", "C", N, "0", N, N, N, N)],
    "title_ratings": [("t1", "8.0", "10"), ("t2", "7.0", None)],
    "title_crew": [("t1", "n1", N)],
    "name_basics": [("n1", "Ada", N, N, N, N)],
}
NEW = {
    "title_basics": [("t1", "movie", "a", N, "0", "2000", N, N, "Drama,Crime"), ("t2", "movie", "B", N, "0", "2001", N, N, ""), ("t4", "short", "D", N, "0", N, N, N, N)],
    "title_ratings": [("t1", "8", "10"), ("t2", "7.0", "")],
    "title_crew": [],
    "name_basics": [("n1", "Ada ", N, N, N, N)],
}


def store(spark, folder, tables):
    for table, rows in tables.items():
        schema = ", ".join(f"{c} string" for c in RAW_COLUMNS[table])
        spark.createDataFrame([RAW_COLUMNS[table], *rows, *rows[:1]], schema).write.parquet(f"{folder}/{table}.parquet")
    return str(folder)


def changes(refresh):
    return sorted(map(tuple, refresh.changes.collect()))


def test_changes_history_and_refreshed_tables(spark, tmp_path):
    old, new = store(spark, tmp_path / "old", OLD), store(spark, tmp_path / "new", NEW)
    refresh = refresh_catalogue(spark, old, new, str(tmp_path / "out"))
    assert changes(refresh) == [
        ("name_basics", "n1", "changed", ["primaryName"]),
        ("title_basics", "t1", "changed", ["primaryTitle", "genres"]),
        ("title_basics", "t3", "removed", None),
        ("title_basics", "t4", "added", None),
        ("title_crew", "t1", "removed", None),
        ("title_ratings", "t1", "changed", ["averageRating"]),
    ]
    history = spark.read.parquet(f"{refresh.history_dir}/title_basics").filter("old is not null").select("old.*")
    assert sorted(map(tuple, history.collect())) == [OLD["title_basics"][0], OLD["title_basics"][2]]
    titles = Catalogue.lenient(spark, refresh.catalogue_dir).title_basics.select("tconst", "primaryTitle").collect()
    assert sorted(map(tuple, titles)) == [("t1", "a"), ("t2", "B"), ("t4", "D")]
    # The same delivery again changes nothing, and going back exchanges added and removed.
    assert changes(refresh_catalogue(spark, refresh.catalogue_dir, new)) == []
    back = {(table, key): change for table, key, change, _ in changes(refresh_catalogue(spark, new, old))}
    swap = {"added": "removed", "removed": "added", "changed": "changed"}
    assert back == {(table, key): swap[change] for table, key, change, _ in changes(refresh)}
