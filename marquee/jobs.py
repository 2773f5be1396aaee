"""Runnable jobs: each reads a catalogue folder and runs one analysis.

Every job is a function of ``(spark, catalogue_dir)`` returning a lazy
DataFrame. Loader jobs write their typed and quarantine tables first, and the reports and director
rankings write or count small tables that decide how the rest is joined.
``catalogue_dir`` holds the four raw tables as all-text Parquet
(``title_basics.parquet`` ...) or as the published tab-separated files
(``title.basics.tsv[.gz]`` ...). Analyses read tables leniently unless the job
name says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans import alike, crew, cube, frequent, genres, links, network, people, predictions, timelines, titles
from marquee.plans.catalogue import Catalogue
from marquee.plans.report import catalogue_report as _catalogue_report
from marquee.schemas import NAME_BASICS, TABLES, TITLE_BASICS, TITLE_CREW, TITLE_RATINGS
from marquee.sources import loaders
from marquee.sources.raw import read_table


def _lenient(spark: SparkSession, catalogue_dir: str) -> Catalogue:
    return Catalogue.lenient(spark, catalogue_dir)


# ---------------------------------------------------------------------------
# Headline questions


def genre_growth(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    """Top 5 genres by growth in movies and TV series from 1990-2000 to 2010-2020."""
    return genres.genre_growth(_lenient(spark, catalogue_dir).title_basics)


def genre_growth_all(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    """Per genre, counts in both periods and their difference."""
    return genres.genre_growth_all(_lenient(spark, catalogue_dir).title_basics)


def genre_growth_by_type(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    """Per title type and genre, counts in both periods and their difference."""
    return genres.genre_growth_by_type(_lenient(spark, catalogue_dir).title_basics)


def top_titles_by_genre(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    """The 10 best-rated titles of each genre among titles with at least 10,000 votes."""
    c = _lenient(spark, catalogue_dir)
    return genres.top_titles_by_genre(c.title_basics, c.title_ratings)


def top_genres_by_decade(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    """Per decade 1900-2020s, the 3 best genres by vote-weighted rating (ties broken by genre)."""
    c = _lenient(spark, catalogue_dir)
    return genres.top_genres_by_decade(c.title_basics, c.title_ratings)


def top_genres_by_decade_with_ties(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    """Per decade, every genre ranked within the top 3, ties sharing a rank."""
    c = _lenient(spark, catalogue_dir)
    return genres.top_genres_by_decade(c.title_basics, c.title_ratings, ties="keep")


def top_genres_by_decade_nested(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    """Per decade, its top 3 genres as an ordered list."""
    c = _lenient(spark, catalogue_dir)
    return genres.top_genres_by_decade_nested(c.title_basics, c.title_ratings)


def top_directors(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    """Top 10 named directors by mean rating over at least 3 highly rated, much-voted titles."""
    c = _lenient(spark, catalogue_dir)
    return crew.top_directors(c.name_basics, c.title_ratings, c.title_crew)


def prolific_crew(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    """Top 10 named directors or writers by distinct titles in 1995-2000, 2005-2010, 2015-2020."""
    c = _lenient(spark, catalogue_dir)
    return crew.prolific_crew(c.title_basics, c.name_basics, c.title_crew)


def catalogue_report(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    """All four headline questions over tables loaded once (lenient reading)."""
    return _catalogue_report(Catalogue.load_once(spark, catalogue_dir, mode="lenient"))


def catalogue_report_strict(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    """All four headline questions over strictly loaded tables."""
    return _catalogue_report(Catalogue.load_once(spark, catalogue_dir, mode="strict"))


# ---------------------------------------------------------------------------
# Titles and their people


def title_sheet(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    """Every title with its facts, rating and the names of its directors and writers."""
    return people.title_sheet(_lenient(spark, catalogue_dir))


def closest_collaborators(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    """For every director and writer, the person with whom they share the most titles."""
    c = _lenient(spark, catalogue_dir)
    return people.closest_collaborators(c.title_crew, c.name_basics)


# ---------------------------------------------------------------------------
# Intermediate results of the questions


def crew_contributions(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    c = _lenient(spark, catalogue_dir)
    return crew.crew_contributions(c.title_crew, c.title_basics)


def director_rating_stats(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    c = _lenient(spark, catalogue_dir)
    return crew.director_rating_stats(c.title_crew, c.title_ratings)


def crew_member_pairs(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return crew.crew_member_pairs(_lenient(spark, catalogue_dir).title_crew)


def rated_titles(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    c = _lenient(spark, catalogue_dir)
    return titles.rated_titles(c.title_basics, c.title_ratings)


def qualifying_director_credits(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    c = _lenient(spark, catalogue_dir)
    return crew.qualifying_director_credits(c.title_crew, c.title_ratings)


def window_crew(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    c = _lenient(spark, catalogue_dir)
    return crew.window_crew(c.title_crew, c.title_basics)


def director_credit_counts(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    c = _lenient(spark, catalogue_dir)
    return crew.director_credit_counts(c.title_crew, c.name_basics)


def titles_by_type_and_year(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return titles.titles_by_type_and_year(_lenient(spark, catalogue_dir).title_basics)


def titles_by_decade(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return titles.titles_by_decade(_lenient(spark, catalogue_dir).title_basics)


def genre_decade_scores(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    c = _lenient(spark, catalogue_dir)
    return genres.genre_decade_scores(c.title_basics, c.title_ratings)


def genre_decade_scores_supported(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    c = _lenient(spark, catalogue_dir)
    return genres.genre_decade_scores_supported(c.title_basics, c.title_ratings)


def sort_genre_scores(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    c = _lenient(spark, catalogue_dir)
    return genres.sort_genre_scores(c.title_basics, c.title_ratings)


def filter_title_types(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return titles.filter_title_types(_lenient(spark, catalogue_dir).title_basics)


def filter_titles_with_genres(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return titles.filter_titles_with_genres(_lenient(spark, catalogue_dir).title_basics)


def filter_credited_titles(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return crew.filter_credited_titles(_lenient(spark, catalogue_dir).title_crew)


def filter_year_range(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return titles.filter_year_range(_lenient(spark, catalogue_dir).title_basics)


def filter_year_windows(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return titles.filter_year_windows(_lenient(spark, catalogue_dir).title_basics)


def filter_qualifying_ratings(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return titles.filter_qualifying_ratings(_lenient(spark, catalogue_dir).title_ratings)


def title_genres(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return genres.title_genres(_lenient(spark, catalogue_dir).title_basics)


def director_credits(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return crew.director_credits(_lenient(spark, catalogue_dir).title_crew)


def writer_credits(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return crew.writer_credits(_lenient(spark, catalogue_dir).title_crew)


def title_crew_members(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return crew.title_crew_members(_lenient(spark, catalogue_dir).title_crew)


# ---------------------------------------------------------------------------
# Statistics


def rating_stats_by_genre(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    c = _lenient(spark, catalogue_dir)
    return genres.rating_stats_by_genre(c.title_basics, c.title_ratings)


def runtime_stats_by_type(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return titles.runtime_stats_by_type(_lenient(spark, catalogue_dir).title_basics)


def rating_quantiles_by_decade(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    c = _lenient(spark, catalogue_dir)
    return genres.rating_quantiles_by_decade(c.title_basics, c.title_ratings)


def approx_contributors_by_window(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    c = _lenient(spark, catalogue_dir)
    return crew.approx_contributors_by_window(c.title_crew, c.title_basics)


def approx_genre_title_counts(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return genres.approx_genre_title_counts(_lenient(spark, catalogue_dir).title_basics)


# ---------------------------------------------------------------------------
# Loading and checking


def load_title_basics(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    """Strictly load titles; writes typed and quarantine tables, returns the typed table."""
    return loaders.load_table_strict(spark, catalogue_dir, TITLE_BASICS).typed


def load_title_ratings(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return loaders.load_table_strict(spark, catalogue_dir, TITLE_RATINGS).typed


def load_title_crew(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return loaders.load_table_strict(spark, catalogue_dir, TITLE_CREW).typed


def load_name_basics(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return loaders.load_table_strict(spark, catalogue_dir, NAME_BASICS).typed


def load_title_basics_lenient(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return loaders.load_table_lenient(spark, catalogue_dir, TITLE_BASICS)


def load_title_ratings_lenient(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return loaders.load_table_lenient(spark, catalogue_dir, TITLE_RATINGS)


def load_name_basics_lenient(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return loaders.load_table_lenient(spark, catalogue_dir, NAME_BASICS)


def load_title_crew_lenient(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return loaders.load_table_lenient(spark, catalogue_dir, TITLE_CREW)


def load_tables(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    """Strictly load all four tables (writing them) and report rows read, loaded and rejected."""
    return loaders.load_all_strict(spark, catalogue_dir).report


def validate_rows(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    """Every field of the four tables that breaks a strict rule, one row per field."""
    parts = [loaders.validation_report(read_table(spark, catalogue_dir, t), t) for t in TABLES]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def find_dangling_ids(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    """Ids mentioned by one table that the table describing them lacks."""
    return links.find_dangling_ids(_lenient(spark, catalogue_dir))


def check_unique_keys(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    """Ids occurring in more than one data row of their table, with copies and distinct versions."""
    parts = [loaders.duplicate_keys(read_table(spark, catalogue_dir, t), t) for t in TABLES]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("table_name", "key", F.col("copies"), F.col("versions"))


# ---------------------------------------------------------------------------
# People and titles over time, and how they are connected


def degrees_of_separation(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    """How many shared titles separate every director and writer from the most credited person."""
    c = _lenient(spark, catalogue_dir)
    return network.degrees_of_separation(c.title_crew, c.name_basics)


def crew_influence(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    """Every director's and writer's share of influence, which people pass on to those they work with."""
    c = _lenient(spark, catalogue_dir)
    return network.crew_influence(c.title_crew, c.name_basics)


def crew_circles(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    """How many colleagues every director and writer has, and how tight a circle they belong to."""
    c = _lenient(spark, catalogue_dir)
    return network.crew_circles(c.title_crew, c.name_basics)


def career_streaks(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    """Every director's and writer's longest run of consecutive years with a new title."""
    c = _lenient(spark, catalogue_dir)
    return timelines.career_streaks(c.title_basics, c.title_crew, c.name_basics)


def series_on_air(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    """Per genre, the largest number of TV series on air in one year, and the first such year."""
    return timelines.series_on_air(_lenient(spark, catalogue_dir).title_basics)


def catalogue_cube(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    """Titles, votes and weighted rating by type, decade and genre, with every subtotal."""
    c = _lenient(spark, catalogue_dir)
    return cube.catalogue_cube(c.title_basics, c.title_ratings)


def similar_titles(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    """All pairs of title names that are spelled nearly alike."""
    return alike.similar_titles(_lenient(spark, catalogue_dir).title_basics)


def predict_ratings(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    """Predicted ratings of all unrated titles and of a hold-out that shows how good they are."""
    return predictions.predict_ratings(_lenient(spark, catalogue_dir))


def frequent_teams(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    """Every team of three or more directors and writers who made at least three titles together."""
    return frequent.frequent_teams(_lenient(spark, catalogue_dir).title_crew)
