"""Routing questions as they are asked, from the question log read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kpiloom.model import KpiModel
from kpiloom.operators.questions import route_questions
from kpiloom.sources.schemas import QUESTIONS
from kpiloom.sources.storage import stream_parquet


def question_stream(spark: SparkSession, path: str) -> DataFrame:
    return stream_parquet(spark, path, QUESTIONS)


def run_question_routing(spark: SparkSession, stream: DataFrame, model: KpiModel, out_dir: str) -> str:
    """Append every routed question to a Parquet table; the file sink and checkpoint make it exactly once."""
    routed = route_questions(stream, model).select("question_id", "asked_at", "project", "kpis", "routed")
    table = f"{out_dir}/routed_questions"
    query = (
        routed.writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return table
