"""Near-duplicate groups of documents by SuperMinHash, banding, verification and union-find.

A document's set holds its distinct word shingles as 64-bit hashes. Documents with
equal sets form one class, so that copies cost nothing further. SuperMinHash gives
each class a signature whose registers come from one random permutation per
shingle; a pass stops as soon as no later rank can lower a register. Classes that
agree on a band are candidates. In each bucket a few pivots are compared with
all members, which joins a large group without forming its pairs. Members that are
still apart are then compared where they share a rare shingle. Every link is confirmed on full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiloom.llm.batches import Words, mixed, slices, stored, words_of
from kpiloom.sources.tables import read_table

#: Two sets of likeness 0.8 share no band with a chance of (1 - 0.8 ** 6) ** 40, about 1 in 190,000.
BANDS, ROWS = 40, 6
#: Members of a bucket that all others are compared with first.
PIVOTS = 3
#: Shingles whose permutations are held at once.
SHINGLES_AT_ONCE = 40_000
#: Each class of set sizes begins at so many times the size of the one before.
SIZE_STEP = 1.02

_ODD = np.uint64(0x9E3779B97F4A7C15)
_WORD = (1 << 64) - 1


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, ascending, and where each text's begin.

    A text with fewer than ``size`` words has its whole word sequence as its only shingle.
    """
    of_word = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in words.distinct.to_pylist()), np.uint64, len(words.distinct))
    hashes, text_of, counts = of_word[words.ids], words.text_of, words.counts
    lengths = np.minimum(counts, size)
    places = np.arange(len(hashes)) - words.starts[:-1][text_of]
    first = np.flatnonzero(places <= (counts - lengths)[text_of])
    code = lengths[text_of[first]].astype(np.uint64)
    for step in range(size):
        inside = step < lengths[text_of[first]]
        following = hashes[np.minimum(first + step, len(hashes) - 1)] if len(hashes) else hashes
        code = np.where(inside, mixed((code + _ODD) ^ following), code)
    order = np.lexsort((code, text_of[first]))
    code, text = code[order], text_of[first][order]
    new = np.ones(len(code), bool)
    new[1:] = (code[1:] != code[:-1]) | (text[1:] != text[:-1])
    return code[new], np.concatenate([[0], np.cumsum(np.bincount(text[new], minlength=len(counts)))])


def super_minhash(hashes: np.ndarray, set_of: np.ndarray, sets: int, registers: int) -> np.ndarray:
    """SuperMinHash signatures (sets x registers). ``hashes`` belong to the sets ``set_of``.

    In step j each shingle draws a value in [j, j + 1) for the next register of its own random
    permutation, so a set whose registers are all filled needs no further step.
    """
    values = np.full(sets * registers, np.iinfo(np.uint64).max, np.uint64)
    order = np.tile(np.arange(registers, dtype=np.int16), (len(hashes), 1))
    live = np.arange(len(hashes))
    for step in range(registers):
        draw = mixed(hashes[live] + np.uint64((step + 1) * int(_ODD) & _WORD))
        other = step + ((draw & np.uint64(0xFFFF)) * np.uint64(registers - step) >> np.uint64(16)).astype(np.int64)
        taken = order[live, other].astype(np.int64)
        order[live, other] = order[live, step]
        np.minimum.at(values, set_of[live] * registers + taken, (np.uint64(step) << np.uint64(48)) | (draw >> np.uint64(16)))
        full = (values.reshape(sets, registers) >> np.uint64(48)).max(1) <= step
        live = live[~full[set_of[live]]]
        if not len(live):
            break
    return values.reshape(sets, registers)


def _band_keys(signatures: np.ndarray) -> np.ndarray:
    """One hash for each band of each signature; the band's number is part of it."""
    rows = signatures.reshape(len(signatures), BANDS, ROWS)
    keys = np.tile(mixed(np.arange(1, BANDS + 1, dtype=np.uint64)), (len(signatures), 1))
    for row in range(ROWS):
        keys = mixed((keys + _ODD) ^ rows[:, :, row])
    return keys.view(np.int64)


def _spans(starts: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Neighbouring sets of about ``most`` shingles in all."""
    at = 0
    while at < len(starts) - 1:
        to = max(at + 1, int(np.searchsorted(starts, starts[at] + most, side="right")) - 1)
        yield at, to
        at = to


def _sketches(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hashes, starts = shingle_sets(words_of(pc.ascii_lower(batch.column("text"))), size)
            for at, to in _spans(starts, SHINGLES_AT_ONCE):
                own, lengths = hashes[starts[at] : starts[to]], np.diff(starts[at : to + 1])
                set_of, n = np.repeat(np.arange(to - at), lengths), to - at
                keys = _band_keys(super_minhash(own, set_of, n, BANDS * ROWS))
                marks = []
                for spread in (own, mixed(own + _ODD)):  # two sums that equal sets share, 128 bits in all
                    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(spread, dtype=np.uint64)])
                    ends = starts[at : to + 1] - starts[at]
                    marks.append((total[ends[1:]] - total[ends[:-1]]).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(at, n),
                        pa.array(lengths.astype(np.int64)),
                        *map(pa.array, marks),
                        pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * BANDS), pa.array(keys.ravel())),
                    ],
                    names=["doc_id", "n_shingles", "mark_a", "mark_b", "bands"],
                )

    return run


def _full_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hashes, starts = shingle_sets(words_of(pc.ascii_lower(batch.column("text"))), size)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(hashes.view(np.int64)))],
                names=["id", "shingles"],
            )

    return run


def _local_forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union-find over the edges of one task: each node that isn't its tree's smallest, with the smallest."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.get(x, x)) != x:
            parent[x] = parent.get(up, up)
            x = up
        return x

    for batch in batches:
        for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(), strict=True):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    nodes = [(x, top) for x in parent if (top := root(x)) != x]
    yield pa.RecordBatch.from_arrays([pa.array([x for x, _ in nodes], pa.int64()), pa.array([x for _, x in nodes], pa.int64())], names=["a", "b"])


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of the links (a, b) reaches: columns id and component.

    Union-find inside each task leaves a forest; large-star and small-star steps then join
    the forests of all tasks. Nodes that are their own component's smallest are left out.
    """
    links = stored(edges.select("a", "b").mapInArrow(_local_forest, "a long, b long"), "components")
    seen = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b").distinct()
        down = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(down, "a").select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b"))
        links = stored(small.where("a != b").distinct(), "components")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
        seen = now


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are alike enough."""
    of_a = sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a"))
    of_b = sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b"))
    shared = F.size(F.array_intersect("set_a", "set_b"))
    alike = 100 * shared >= percent * (F.size("set_a") + F.size("set_b") - shared)
    return pairs.join(of_a, "a").join(of_b, "b").where(alike).select("a", "b")


def _ordered(pairs: DataFrame) -> DataFrame:
    """Each pair of different ids (id, other) once, as (a, b) with a below b."""
    return pairs.where("id != other").select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()


def _least_shared(a: Column, b: Column, percent: int) -> Column:
    """Shingles that sets of sizes ``a`` and ``b`` share at least if they are alike enough."""
    return F.ceil((a + b) * percent / (100 + percent))


def _pairs_apart(members: DataFrame, percent: int) -> DataFrame:
    """Pairs (id, other) of ``members`` (id, size, component, shingles) in different groups that may be alike enough; no such pair is missing.

    With the shingles of all sets in one order, rarest first, two sets that share at least k shingles share one
    among the first (size - k + 1) of each. Edited copies of one text differ in rare shingles, so few of them meet there. As k
    depends on both sizes, the larger set of a pair looks up each class of smaller sizes with a start of its own length.
    The group with most entries under a shingle isn't compared with itself.
    """
    shingles = members.select("id", "size", "component", F.explode("shingles").alias("shingle"))
    common = shingles.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    of_set = Window.partitionBy("id")
    place = F.col("size") - F.count("*").over(of_set) + F.row_number().over(of_set.orderBy("n", "shingle"))
    smallest = F.ceil(F.col("size") * percent / 100)
    start = F.col("size") - _least_shared(smallest, F.col("size"), percent) + 1
    placed = stored(shingles.join(common, "shingle").withColumn("place", place).where(F.col("place") <= start).drop("n"), "near-duplicates")

    def size_class(size: Column) -> Column:
        return F.floor(F.log(size) / math.log(SIZE_STEP)).cast("int")

    def looked_up(number: Column) -> Column:
        from_size = F.greatest(smallest, F.floor(F.pow(F.lit(SIZE_STEP), number) * (1 - 1e-9)))
        return F.col("place") <= F.col("size") - _least_shared(from_size, F.col("size"), percent) + 1

    key = ["shingle", "class"]
    smaller = placed.where(F.col("place") <= F.col("size") - _least_shared(F.col("size"), F.col("size"), percent) + 1).withColumn("class", size_class(F.col("size")))
    larger = placed.withColumn("class", F.explode(F.filter(F.sequence(size_class(smallest), size_class(F.col("size"))), looked_up)))
    main = smaller.groupBy(*key, "component").agg(F.count("*").alias("n")).groupBy(key).agg(F.max_by("component", F.struct("n", "component")).alias("main"))
    outside = F.col("component") != F.col("main")
    x = smaller.join(main, key).withColumn("outside", outside).alias("x")
    y = larger.join(main, key).withColumn("outside", F.explode(F.when(outside, F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(True))))).alias("y")
    shared = _least_shared(F.col("x.size"), F.col("y.size"), percent)
    fits = (F.col("x.size") <= F.col("y.size")) & (F.col("x.place") <= F.col("x.size") - shared + 1) & (F.col("y.place") <= F.col("y.size") - shared + 1)
    same_key = (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.class") == F.col("y.class")) & (F.col("x.outside") == F.col("y.outside"))
    return x.join(y, same_key & (F.col("x.component") != F.col("y.component")) & fits).select("x.id", F.col("y.id").alias("other"))


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Links documents whose shingle sets have a Jaccard likeness of ``percent`` or more, and groups them.

    ``documents`` needs an integer doc_id without repeats, and text. Returns doc_id, n_shingles,
    component_id (the smallest doc_id that links reach) and kept (doc_id is component_id).
    A-Z count as lower case. A text without words, or null, has an empty set and links with nothing.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    sketched = stored(docs.mapInArrow(_sketches(shingle_words), "doc_id long, n_shingles long, mark_a long, mark_b long, bands array<long>"), "near-duplicates")
    same = ["n_shingles", "mark_a", "mark_b"]
    classes = stored(sketched.where("n_shingles > 0").groupBy(same).agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands")), "near-duplicates")

    member = classes.select("id", F.col("n_shingles").alias("size"), F.explode("bands").alias("key"))
    shared = member.groupBy("key").agg(F.count("*").alias("n"), F.array(*(F.min(F.struct(F.xxhash64("id", F.lit(i)), "id"))["id"] for i in range(PIVOTS))).alias("pivots")).where("n > 1")
    buckets = stored(member.join(shared.select("key", "pivots"), "key"), "near-duplicates")
    candidates = buckets.select(F.col("id").alias("doc_id")).distinct()
    sets = stored(docs.join(candidates, "doc_id", "left_semi").mapInArrow(_full_sets(shingle_words), "id long, shingles array<long>"), "near-duplicates")

    links = stored(_confirmed(_ordered(buckets.select("id", F.explode("pivots").alias("other"))), sets, percent), "near-duplicates")
    groups = components(links)

    # Members of buckets that the pivots left in different groups.
    apart = buckets.select("key", "id").join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    divided = apart.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("key")
    members = apart.join(divided, "key").select("id", "component").distinct().join(sets, "id").withColumn("size", F.size("shingles"))
    more = stored(_confirmed(_ordered(_pairs_apart(members, percent)), sets, percent), "near-duplicates")
    if not more.isEmpty():
        groups = components(links.union(more))

    whole = classes.join(groups, "id", "left").select(*(F.col(c).alias(f"of_{c}") for c in same), F.coalesce("component", "id").alias("component"))
    matches = [F.col(c) == F.col(f"of_{c}") for c in same]
    return sketched.join(whole, matches, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"), (F.coalesce("component", "doc_id") == F.col("doc_id")).alias("kept")
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near-duplicate documents on two-word shingles."""
    return near_duplicates(read_table(spark, sf_dir, "documents"), shingle_words=2)
