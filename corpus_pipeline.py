"""From crawled documents to training tokens, in stages that each keep their result.

Every stage is a function of (spark, docs, folder) that works on all documents of the stage before.
``folder`` holds the tables that a stage learns from. All stages but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.byte_bpe import byte_bpe_round_trip
from marquee.llm.language import UNKNOWN, fit_languages, has_letters, predicted_language
from marquee.llm.mixing import mix_corpus
from marquee.llm.quality import keep_good
from marquee.llm.simhash import drop_near_copies
from marquee.llm.tables import read, written


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are more likely good than bad, as learnt from the labelled ones."""
    labels = read(spark, folder, "labels").select(F.col("doc_id").alias("id"), F.col("quality").alias("good"))
    return keep_good(docs, labels)


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that can be told, with that language as their ``lang``.

    Without any document to learn languages from, all texts with letters stay, with their ``lang`` as it is.
    """
    model = fit_languages(docs)
    if model is None:
        return docs.filter(has_letters(F.col("text")))
    found = docs.withColumn("lang", predicted_language(model, F.col("text"))["lang_pred"])
    return found.filter(F.col("lang") != UNKNOWN)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs, words=3, max_bits=3)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A sample of the documents in which sources, languages and topics have their target weights."""
    return mix_corpus(docs).filter("mix.sampled").drop("mix")


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's tokens, counted and as digests of the ids and of the bytes they decode to."""
    return byte_bpe_round_trip(docs)


STAGES = [
    ("quality classifier", good_quality),
    ("language ID", known_language),
    ("SimHash near-dedup", without_near_copies),
    ("mixing sources to target weights", mixed),
    ("byte-level BPE encoding and decoding", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``, writing each result and reading it again."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
