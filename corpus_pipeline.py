"""Preparing a text corpus for training, stage by stage.

Each stage is a function of (spark, docs, folder): ``docs`` holds the documents
that are left, ``folder`` the other tables. A stage's rows are written as
Parquet, and the next stage reads them.

    python corpus_pipeline.py /data/corpus
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import bpe, decontamination, near_duplicates, pseudonyms, toxicity
from encore.llm.storage import stored
from encore.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are not toxic, by a grammar learned from ``labels``."""
    grammar = toxicity.learn(docs, read_table(spark, folder, "labels"))
    return docs.where(toxicity.toxicity(F.col("text"), grammar) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the ``benchmark`` items."""
    return decontamination.without_shared_passages(docs, read_table(spark, folder, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with pseudonyms in place of personal data."""
    return pseudonyms.pseudonymize(docs, pseudonyms.secret_key()).withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), F.lit(0).cast("long")))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    ranks = bpe.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE))
    return bpe.encode_texts(docs, ranks)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pseudonyms", replace_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).show()
