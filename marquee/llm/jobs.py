"""Runnable jobs: each applies one operator to a whole table of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.alignment import align_tokenizers
from marquee.llm.byte_bpe import byte_bpe_round_trip
from marquee.llm.language import fit_languages, predicted_language
from marquee.llm.lattice import lattice_components
from marquee.llm.mixing import mix_corpus
from marquee.llm.personal_data import find_personal_data
from marquee.llm.quality import score_quality
from marquee.llm.simhash import simhash_components
from marquee.llm.site_tree import extract_text
from marquee.llm.tables import read, remainder
from marquee.llm.token_counts import token_counts
from marquee.llm.token_files import document_digests, write_token_files
from marquee.llm.top_k import top_k_inner_products
from marquee.sources.storage import new_run_dir


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its mixing cell, sampling probability and whether it is in the sample."""
    return mix_corpus(read(spark, folder, "documents")).select("doc_id", "mix.*")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the smallest id among its near copies."""
    return simhash_components(read(spark, folder, "documents"), words=3, max_bits=3)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token sequences and read back where each one lies."""
    target = new_run_dir(spark, "token-sequences")
    files = write_token_files(read(spark, folder, "documents"), target)
    return document_digests(spark, target, files)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 best inner products of every hundredth vector with all others."""
    return top_k_inner_products(read(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score; a third of the labels is held out from learning."""
    docs = read(spark, folder, "documents")
    labels = read(spark, folder, "labels").filter(remainder(F.col("doc_id"), 3) != 1)
    scored = score_quality(docs, labels.select(F.col("doc_id").alias("id"), F.col("quality").alias("good")))
    return scored.select(
        F.col("id").alias("doc_id"),
        (remainder(F.col("id"), 3) == 1).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's size in bytes and tokens."""
    return token_counts(read(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's predicted language; a fifth of the documents is held out from learning."""
    docs = read(spark, folder, "documents")
    held_out = remainder(F.col("doc_id"), 5) == 0
    model = fit_languages(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), predicted_language(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(read(spark, folder, "pages"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's links to near copies with the same label, and the smallest id that they lead to."""
    return lattice_components(read(spark, folder, "embeddings"))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's byte-level BPE tokens and their decoded bytes, as digests."""
    return byte_bpe_round_trip(read(spark, folder, "documents"))


def align_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens by two tokenizers, and how usual their links are in the whole corpus."""
    return align_tokenizers(read(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's numbers of strictly matched addresses and numbers, their digest, and all spans of personal data."""
    found = find_personal_data(read(spark, folder, "documents"))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")]
    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))
