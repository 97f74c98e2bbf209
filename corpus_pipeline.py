"""From raw documents to a tokenised training set.

``STAGES`` are applied in order.  Each takes the session, the documents that
the stage before kept and the folder of input tables, and returns what it
keeps; its result is written and read again before the next one runs.  All
but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import mixing, pii, simhash, toxicity
from tessera.llm.bpe import Codec
from tessera.llm.queries import RANK_FILE
from tessera.llm.sampling import in_fold
from tessera.sources.tables import read_table
from tessera.workspace import cut_lineage

MOST_TOXIC = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that score as toxic; a third of the labels is held
    back, so that the scores can be checked."""
    labels = read_table(spark, sf_dir, "labels").where(~in_fold(F.col("doc_id"), 3, 1))
    scored = toxicity.score(docs, toxicity.learn(docs, labels))
    return scored.where(F.col("toxicity") < MOST_TOXIC).select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle=3)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return pii.mask(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and order documents by the sources' weights."""
    return mixing.mixed(docs)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids, checked against its text by decoding them."""
    codec = Codec(spark, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    marked = docs.select("doc_id", "source", "text", F.xxhash64(F.coalesce("text", F.lit("")).cast("binary")).alias("was"))
    decoded = codec.encode(marked, decode=True)
    same = F.xxhash64("decoded") == F.col("was")
    return decoded.select("doc_id", "source", "ids", F.size("ids").alias("n_tokens"), same.alias("round_trip"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("personal_data", mask_personal_data),
    ("mixing", mix_sources),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The tokenised training set of the ``documents`` in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return docs
