"""Draws documents with chances that follow a target distribution.

Runs of one to three words are hashed into buckets. A bucket's gain says how much more often the target texts use it than
all documents do, and a document's weight is the sum of the gains of its runs. Gumbel noise from a hash of the
document's id, added to the weight, turns "take the highest scores" into a draw without replacement.

The last score that is drawn is found by distributed quickselect: random pivots, exact counts of what lies below, on
and above each, and the same again between the two pivots around the wanted place. Only the documents drawn are sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from kpiloom.llm.batches import Words, slices, stored, sums, words_of
from kpiloom.operators.ordering import numbered
from kpiloom.sources.tables import read_table

BUCKETS, LONGEST_RUN = 10_000, 3
#: Documents with fewer words are never drawn.
LEAST_WORDS = 20
#: Pivots of one quickselect pass.
PIVOTS = 16

#: ASCII letters and digits stay, A-Z as lower case; other ASCII characters separate words. Bytes of other characters stay.
_LETTERS = np.array([ord(chr(b).lower()) if b >= 128 or chr(b).isalnum() else ord(" ") for b in range(128)] + list(range(128, 256)), np.uint8)


def plain_words(texts: pa.Array) -> Words:
    """The words of each text, lower-cased in A-Z only; a null text has none."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    letters = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    plain = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(ends - ends[0]), pa.py_buffer(_LETTERS[letters]))
    return words_of(plain.cast(pa.string()))


@lru_cache(maxsize=4096)
def _advanced(length: int) -> np.ndarray:
    """What ``length`` further bytes make of a checksum, as a table for each of its four bytes.

    crc32(a + b) is this change of crc32(a), combined by exclusive or with crc32(b).
    """
    zeros = bytes(length)
    bits = [zlib.crc32(zeros, 1 << bit) ^ zlib.crc32(zeros) for bit in range(32)]
    table = np.zeros((4, 256), np.uint32)
    for part in range(4):
        for bit in range(8):
            table[part, 1 << bit : 2 << bit] = table[part, : 1 << bit] ^ np.uint32(bits[8 * part + bit])
    return table


def run_buckets(words: Words) -> np.ndarray:
    """The bucket of the run of 1, 2, ... words that begins at each word (a row for each length); ``BUCKETS`` where the text ends before."""
    distinct = words.distinct.cast(pa.binary()).to_pylist()
    alone = np.fromiter((zlib.crc32(w) for w in distinct), np.uint32, len(distinct))
    behind = np.fromiter((zlib.crc32(b" " + w) for w in distinct), np.uint32, len(distinct))
    lengths, length_of = np.unique(np.fromiter((len(w) + 1 for w in distinct), np.int64, len(distinct)), return_inverse=True)
    tables = np.stack([_advanced(int(n)) for n in lengths]) if len(lengths) else np.zeros((1, 4, 256), np.uint32)

    found = np.full((LONGEST_RUN, len(words.ids)), BUCKETS, np.int64)
    text_of, code = words.text_of, alone[words.ids]
    for more in range(LONGEST_RUN):
        if more:
            following = words.ids[more:]
            table, code = length_of[following], code[: len(following)]
            code = behind[following] ^ np.bitwise_xor.reduce([tables[table, part, (code >> np.uint32(8 * part)) & np.uint32(255)] for part in range(4)])
        whole = text_of[more:] == text_of[: len(text_of) - more]
        found[more, : len(code)][whole] = code[whole] % BUCKETS
    return found


def run_counts(texts: DataFrame) -> np.ndarray:
    """How many runs of all ``text`` values fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in slices(batches, "text"):
            counts += np.bincount(run_buckets(plain_words(batch.column("text"))).ravel(), minlength=BUCKETS + 1)[:BUCKETS]
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["bucket", "n"])

    found = texts.select(F.col("text").cast("string").alias("text")).mapInArrow(run, "bucket long, n long")
    counts = np.zeros(BUCKETS, np.int64)
    for row in found.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # BUCKETS rows at most
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much likelier each bucket is in the target, rounded down; one is added to each count."""
    s, t = float(corpus.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((b + 1.0) * (s + BUCKETS) / ((a + 1.0) * (t + BUCKETS)))) for a, b in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def weighed(documents: DataFrame, gains: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features (runs) and weight of every document."""
    of_bucket = np.append(gains, 0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = plain_words(batch.column("text"))
            buckets = run_buckets(words)
            columns = [words.counts, sums((buckets < BUCKETS).sum(0), words.starts), sums(of_bucket[buckets].sum(0), words.starts)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c.astype(np.int64)) for c in columns)], names=["doc_id", "n_words", "n_features", "weight"])

    doc_id = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, f"doc_id {doc_id}, n_words long, n_features long, weight long")


def gumbel(seed: int) -> Column:
    """A thousand times Gumbel noise, rounded down, from a hash of ``seed`` and doc_id (null: empty)."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296)))


def kth_key(rows: DataFrame, key: list[str], k: int) -> Column:
    """The ``k``-th smallest combination of the ``key`` columns (from 1), as a struct to compare with. ``rows`` has ``k`` rows at least."""
    types = {name: rows.schema[name].dataType for name in key}

    def literal(row: Row) -> Column:
        return F.struct(*(F.lit(row[name]).cast(types[name]).alias(name) for name in key))

    between, passes = rows.select(*key), 0
    while True:
        pivots = between.orderBy(F.xxhash64(F.lit(passes), *key), *key).limit(PIVOTS).distinct().orderBy(*key).collect()
        own = F.struct(*key)
        above = sum((F.when(own > literal(p), 2).otherwise(F.when(own == literal(p), 1).otherwise(0)) for p in pivots), F.lit(0))
        counts = dict(between.groupBy(above.alias("part")).count().collect())  # odd parts are on a pivot, even ones between two
        part = 0
        while k > counts.get(part, 0):
            k -= counts.get(part, 0)
            part += 1
        if part % 2:
            return literal(pivots[part // 2])
        if part:
            between = between.where(own > literal(pivots[part // 2 - 1]))
        if part // 2 < len(pivots):
            between = between.where(own < literal(pivots[part // 2]))
        passes += 1


def resampled(documents: DataFrame, target: DataFrame, percent: int = 5, seed: int = 42) -> DataFrame:
    """Draws ``percent`` of the documents with at least ``LEAST_WORDS`` words, by likeness to the ``target`` texts.

    Returns a row for each document: doc_id, n_features, weight, score, rank (1 for the highest score; null if not drawn) and
    n_words. Equal scores are ranked by doc_id. Null and empty texts have no runs and a weight of 0. Rows that repeat a doc_id are
    documents of their own; if they are equal in score as well, either may be drawn first. No documents or a share below one: none is drawn.
    """
    gains = bucket_gains(run_counts(documents), run_counts(target))
    scored = weighed(documents, gains).withColumn("score", F.col("weight") + gumbel(seed)).withColumn("below", -F.col("score")).withColumn("row", F.monotonically_increasing_id())
    scored = stored(scored, "importance-resampling")
    eligible = F.col("n_words") >= LEAST_WORDS
    wanted = scored.where(eligible).count() * percent // 100
    columns = [F.col(name) for name in ("doc_id", "n_features", "weight", "score", "rank", "n_words")]
    if not wanted:
        return scored.withColumn("rank", F.lit(None).cast("long")).select(*columns)
    key = ["below", "doc_id", "row"]
    drawn = eligible & (F.struct(*key) <= kth_key(scored.where(eligible), key, wanted))
    winners = numbered(scored.where(drawn), [F.col(name) for name in key], "rank")
    return winners.select(*columns).union(scored.where(~drawn).withColumn("rank", F.lit(None).cast("long")).select(*columns))


def benchmark_like_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document, with the rank of those drawn for their likeness to the benchmark texts."""
    return resampled(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
