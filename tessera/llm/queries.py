"""Jobs over a folder of tables: each applies one operator to a whole table.

Texts, spans and ids are condensed to columns that can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import hamming, language, mixing, near_texts, ngrams, pii, resampling, simhash, toxicity, vectors
from .bpe import Codec
from .sampling import in_fold

RANK_FILE = "byte_bpe_50k.tiktoken"


def personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in every document: counts by kind and a checksum of what
    the strict rules find, and all spans including those found by the trees."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    found = pii.with_spans(docs, pii.train(docs))
    kinds = F.transform("strict", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("bigint").alias(f"n_{k}") for k in pii.KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(pii.listed(F.col("strict")), 256).alias("base_sha256"), pii.listed(F.col("found")).alias("spans")
    )


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How often the training mix takes each document, and when."""
    return mixing.mixing_plan(read_table(spark, base, "documents"))


def vector_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of near-duplicate vectors within each label."""
    return vectors.near_duplicate_vectors(read_table(spark, base, "embeddings"))


def text_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of near-duplicate documents by fingerprints of three-word shingles."""
    found = simhash.near_duplicates(read_table(spark, base, "documents"), shingle=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")


def languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them."""
    docs = read_table(spark, base, "documents")
    held_out = in_fold(F.col("doc_id"), 4, 2)
    known = language.dictionaries(docs.where(~held_out))
    found = language.identify(docs.select("doc_id", "text"), known)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "sure")


def token_ids(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's token ids and the text decoded from them, as checksums.
    ``tokenizers`` is the folder of the rank file (default: TOKENIZER_DIR)."""
    codec = Codec(spark, os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANK_FILE))
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    decoded = codec.encode(docs, decode=True)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return decoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_codes(spark: SparkSession, base: str) -> DataFrame:
    """The ten nearest vectors, by binary code, of every twentieth vector."""
    vectors_ = read_table(spark, base, "embeddings")
    codes = vectors_.select(F.col("vec_id").alias("id"), hamming.sign_code(F.col("embedding")).alias("code"))
    return hamming.nearest_codes(codes, codes.where(F.col("id") % 20 == 0), k=10)


def toxic_texts(spark: SparkSession, base: str, threshold: float = 0.7) -> DataFrame:
    """Every document's toxicity, learnt from two thirds of the labels."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    held_out = in_fold(F.col("doc_id"), 3, 1)
    examples = toxicity.learn(docs, read_table(spark, base, "labels").where(~held_out))
    return toxicity.score(docs, examples).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= threshold).cast("int").alias("predicted"), "evidence",
    )


def text_probability(spark: SparkSession, base: str) -> DataFrame:
    """Every document's log probability under a model of four fifths of them."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    held_out = in_fold(F.col("doc_id"), 5, 1)
    found = ngrams.score(docs, ngrams.learn(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), *found.columns[1:])


def resampled_documents(spark: SparkSession, base: str) -> DataFrame:
    """A quarter of the documents, drawn to resemble the benchmark texts."""
    return resampling.resample(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))


def near_text_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share four fifths of their runs of five words."""
    return near_texts.near_texts(read_table(spark, base, "documents"))
