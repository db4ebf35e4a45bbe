"""The stages of the corpus pipeline on documents with missing or repeated ids, extra columns, and none at all."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from kpiloom.sources.tables import read_table


@pytest.fixture(scope="module")
def docs(spark, sf0001):
    return read_table(spark, sf0001, "documents").where("trim(text) != ''")


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_toxic, corpus_pipeline.drop_low_quality])
def test_filters_judge_documents_without_an_id_like_others(spark, sf0001, docs, stage):
    unnamed = docs.withColumn("doc_id", F.lit(None).cast(docs.schema["doc_id"].dataType))
    kept = stage(spark, docs.union(unnamed), sf0001).collect()
    with_id = Counter(r["text"] for r in kept if r["doc_id"] is not None)
    assert with_id and with_id == Counter(r["text"] for r in kept if r["doc_id"] is None)


def test_a_row_that_comes_twice_is_kept_once(spark, sf0001, docs):
    once = corpus_pipeline.drop_near_duplicates(spark, docs, sf0001).collect()
    twice = corpus_pipeline.drop_near_duplicates(spark, docs.union(docs), sf0001).collect()
    assert sorted(r["doc_id"] for r in twice) == sorted(r["doc_id"] for r in once)


def test_pieces_of_documents_without_an_id_are_told_apart(spark, sf0001):
    unnamed = spark.createDataFrame([(None, "river stone"), (None, "winter market"), (5, "copper"), (5, "copper")], "doc_id long, text string")
    pieces = corpus_pipeline.pack(spark, unnamed, sf0001).collect()
    assert Counter(r["doc_id"] for r in pieces if r["start"] == 0) == {None: 2, 5: 2}
    assert len({r["row_id"] for r in pieces}) == 4


FILTERS = [corpus_pipeline.drop_toxic, corpus_pipeline.drop_low_quality, corpus_pipeline.drop_near_duplicates]


@pytest.mark.parametrize("stage", FILTERS)
def test_filters_leave_extra_columns_alone(spark, sf0001, docs, stage):
    extra = docs.withColumns({name: F.lit(7) for name in ("row_id", "score", "id", "number", "kept", "label")})
    kept = stage(spark, extra, sf0001)
    assert kept.dtypes == extra.dtypes
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(r["doc_id"] for r in stage(spark, docs, sf0001).collect())


@pytest.mark.parametrize("stage", [*FILTERS, corpus_pipeline.pack])
def test_no_documents_give_no_rows(spark, sf0001, docs, stage):
    assert stage(spark, docs.where("doc_id < 0"), sf0001).isEmpty()
