"""Document fingerprints that keep every shingle hash below a fixed fraction of the hash range.

A fingerprint grows with its text, so the overlap of two fingerprints estimates how much
of the smaller text the larger one contains, however unequal they are, and the union of
fingerprints is the fingerprint of the joined shingles. Shingles are runs of 16 characters. A text with
no hash below the fraction keeps its smallest one instead, so that only an empty text has an empty fingerprint.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiloom.llm.batches import mixed, slices, stored
from kpiloom.sources.tables import read_table

#: Characters in a shingle, a power of two.
SHINGLE = 16
#: One hash in 2 ** 4 is kept.
FRACTION_BITS = 4
#: Documents of so many neighbouring ids are put in order together.
BLOCK = 2048


def sketch(text: str) -> np.ndarray:
    """The kept shingle hashes, ascending, as unsigned 32-bit numbers below the fraction; a lone smallest hash may lie above."""
    code = mixed(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1))
    width = 1
    while width < SHINGLE and len(code) > width:
        code = mixed(code[:-width] * np.uint64(3) + code[width:])
        width *= 2
    code = (code >> np.uint64(32)).astype(np.uint32)
    low = code[code < np.uint32(1 << (32 - FRACTION_BITS))]
    return np.unique(low if len(low) else code.min(keepdims=True) if len(code) else code)


def fingerprint(hashes: np.ndarray) -> str:
    return base64.b64encode(hashes.astype("<u4").tobytes()).decode()


def hashes_of(text: str) -> np.ndarray:
    """The hashes in a fingerprint."""
    return np.frombuffer(base64.b64decode(text), "<u4")


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the smaller text's shingles that the other has too; two empty texts are alike."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    return len(np.intersect1d(a, b, assume_unique=True)) / min(len(a), len(b))


def with_next_text(documents: DataFrame) -> DataFrame:
    """doc_id, text and next_text: the text of the next lower doc_id; the lowest has that of the highest.

    Null texts become empty. Neighbours are found within blocks of ids; only the highest document of
    each block is sent to the next block as well, so no task sorts more than a block.
    """
    docs = documents.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.floor(F.col("doc_id") / BLOCK).alias("block"))
    tops = docs.groupBy("block").agg(F.max("doc_id").alias("top"))
    order = Window.orderBy("block")
    highest = tops.agg(F.max("top").alias("highest"))
    edges = tops.select("block", F.lag("top").over(order).alias("below")).crossJoin(F.broadcast(highest)).select(F.col("block").alias("into"), F.coalesce("below", "highest").alias("edge"))
    edges = stored(edges, "fingerprints")  # its size is known then, so that Spark needn't shuffle texts to find a few of them
    sent = docs.join(edges, docs["doc_id"] == edges["edge"]).select("doc_id", "text", F.col("into").alias("block"), F.lit(False).alias("own"))
    within = Window.partitionBy("block").orderBy("own", "doc_id")
    return docs.withColumn("own", F.lit(True)).select(*sent.columns).union(sent).withColumn("next_text", F.lag("text").over(within)).where("own").select("doc_id", "text", "next_text")


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last: tuple[str | None, np.ndarray] = (None, np.empty(0, np.uint32))
    for batch in slices(batches, "text"):
        rows = []
        for text, following in zip(batch.column("text").to_pylist(), batch.column("next_text").to_pylist(), strict=True):
            following = following or ""
            half = len(text) // 2
            edited = text[: len(text) - half] + following[:half]
            own, changed = sketch(text), sketch(edited)
            after = last[1] if last[0] == following else sketch(following)
            rows.append((len(text), hashlib.sha256(edited.encode()).hexdigest(), fingerprint(own), fingerprint(changed), containment(own, changed), containment(own, after)))
            last = text, own
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(column) for column in zip(*rows, strict=True))],
            names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
        )


def fingerprints(documents: DataFrame) -> DataFrame:
    """doc_id and fingerprint of every document; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([fingerprint(sketch(text or "")) for text in batch.column("text").to_pylist()], pa.string())], names=["doc_id", "fingerprint"])

    doc_id = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, f"doc_id {doc_id}, fingerprint string")


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's fingerprint, and how near it is to that of a half-replaced copy and of the next document."""
    return with_next_text(read_table(spark, sf_dir, "documents")).mapInArrow(
        _compared, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    )
