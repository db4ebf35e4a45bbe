"""Places in a global order, without gathering the rows in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiloom.sources.storage import new_run_dir

#: ``monotonically_increasing_id`` keeps the partition in the bits above these.
PARTITION_BITS = 33


def numbered(df: DataFrame, order: list[Column], name: str = "number") -> DataFrame:
    """``df`` with each row's place in ``order``, from 1, as ``name`` (which replaces a column of that name).

    Rows are dealt by ranges of the order and sorted within each; a row's place is its place there plus the rows of
    all ranges before. Only the ranges' row counts reach Spark's driver. Rows that are equal in the
    whole order share a range, so end it with something that tells rows apart. The result is a stored table.
    """
    spark, path = df.sparkSession, new_run_dir(df.sparkSession, "numbered")
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(name, F.monotonically_increasing_id())
    ranged.write.parquet(path)
    placed = spark.read.schema(ranged.schema).parquet(path)
    part = F.shiftright(name, PARTITION_BITS)
    before, offsets = 0, []
    for row in sorted(placed.groupBy(part.alias("part")).count().collect()):
        offsets.append((row["part"], before))
        before += row["count"]
    if not offsets:
        return placed
    known = F.broadcast(spark.createDataFrame(offsets, "of_part long, before_part long"))  # a row a partition
    inside = F.col(name).bitwiseAND((1 << PARTITION_BITS) - 1)
    return placed.join(known, part == F.col("of_part")).withColumn(name, F.col("before_part") + inside + 1).drop("of_part", "before_part")
