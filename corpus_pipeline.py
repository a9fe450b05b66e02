"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and returns what goes on to the
next. All but the last keep the columns of the documents. Between stages the
documents are written to shared storage, so a lost executor costs one stage's
tasks and not the work before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navwright.llm import mixing, near_duplicates, packing, personal_data, toxicity
from navwright.llm.tables import id_remainder, read_corpus, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that score as toxic; learnt from the labelled documents outside the held-out fold."""
    usable = id_remainder(F.col("doc_id"), 4) != toxicity.HELD_OUT
    return toxicity.without_toxic(docs, toxicity.learn(docs, read_corpus(spark, sf_dir, "labels"), usable))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return near_duplicates.without_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind and bring the character counts up to date."""
    masked = personal_data.mask_personal_data(docs, personal_data.learn(docs))
    return masked.withColumns({c: F.length("text").cast(docs.schema[c].dataType) for c in docs.columns if c == "n_chars"})


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    return mixing.mixed(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's tokens in sequences of at most 1024; the token ids are in the result."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
