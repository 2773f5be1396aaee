"""marquee: film and television catalogue analytics on Apache Spark.

The library reads the four raw catalogue tables (titles, ratings, crew and
people; tab-separated files or all-text Parquet), parses them leniently or
strictly, and answers catalogue questions as lazy DataFrame transformations
built from Spark's built-in functions.

Layout:

* ``marquee.functions`` - column expressions: field parsing, list handling,
  year arithmetic, exact ratio arithmetic.
* ``marquee.sources`` - readers, strict and lenient loaders, row validation,
  quarantine and load reports.
* ``marquee.operators`` - reusable DataFrame operators: filters, list
  expansion, size-checked joins, aggregates and ranking.
* ``marquee.plans`` - the analyses themselves, one function per question,
  each taking typed tables and returning a DataFrame.
* ``marquee.jobs`` - runnable jobs of ``(spark, catalogue_dir)`` that read a
  catalogue folder and run one analysis over it.
* ``marquee.streaming`` - incremental ingest of newly delivered catalogue files.
"""

__version__ = "0.1.0"
