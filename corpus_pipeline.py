"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept and writes its own result, so a run that was
stopped loses one stage at most. The filters return the columns they were given; packing returns the pieces.
Each row is a document of its own: its doc_id may be null or come again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.llm.batches import stored
from kpiloom.llm.near_duplicates import near_duplicates
from kpiloom.llm.packing import VOCABULARY, packed_pieces
from kpiloom.llm.rule_ensemble import fitted_rules, quality_scores
from kpiloom.llm.toxicity import THRESHOLD, fitted_classifier, toxicity_score
from kpiloom.operators.ordering import numbered
from kpiloom.sources.tables import read_table


def _whole(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as a struct in place of its doc_id, beside its text: what a scoring function passes through unread."""
    return docs.select(F.struct(*docs.columns).alias("doc_id"), "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose toxicity score reaches the threshold."""
    model = fitted_classifier(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity_score(F.col("text"), model) < THRESHOLD)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the rule ensemble gives less than even odds of good quality."""
    rules = fitted_rules(docs, read_table(spark, sf_dir, "labels"))
    return quality_scores(_whole(docs), rules).where("score >= 0.5").select("doc_id.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the lowest doc_id (null after all others) of each near-duplicate group, and every document without words.

    Where doc_ids repeat or are null, the rows are numbered first, in the order of doc_id.
    """
    if docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        first = near_duplicates(docs, shingle_words=2).where("kept").select(F.col("doc_id").alias("first_id"))
        return docs.join(first, F.col("doc_id") == F.col("first_id"), "left_semi")
    rows = numbered(_whole(docs), [F.asc_nulls_last("doc_id.doc_id"), F.xxhash64("text")], "number")
    first = near_duplicates(rows.select(F.col("number").alias("doc_id"), "text"), shingle_words=2).where("kept").select(F.col("doc_id").alias("first_id"))
    return rows.join(first, F.col("number") == F.col("first_id"), "left_semi").select("doc_id.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the remaining documents into training sequences; row_id tells pieces of different documents apart where doc_ids repeat."""
    named = docs.select(F.struct("doc_id", F.monotonically_increasing_id().alias("row_id")).alias("doc_id"), "text")
    pieces = packed_pieces(named, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return pieces.select("doc_id.doc_id", "doc_id.row_id", *pieces.columns[1:])


STAGES = [
    ("toxicity", drop_toxic),
    ("quality classifier", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``sf_dir`` and returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
