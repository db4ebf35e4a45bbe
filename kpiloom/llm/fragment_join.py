"""Exact Jaccard join of documents on word shingles, with the shingles' global order cut into fragments.

Documents with equal sets form one class. Classes that have too many shingles of their own among their first ones in hash order can't be
alike enough to any other and leave. For the others, all shingles that two sets or more share are put in one global order, rarest first, and the order is cut into
fragments. Each set thereby falls into short segments. The rare end of the order yields the candidate pairs; how
much a pair has in common is counted in each fragment on its own, and the counts are summed per pair.

A large group of copies doesn't form all its pairs: the members of a bucket are first compared with a few of them, and
afterwards only with members that those links left in another group. A bitmap of each set rules out most pairs that
are somewhat alike before they are counted: each shingle flips one bit, so the bits that differ are no more than the shingles that do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiloom.llm.batches import mixed, slices, stored, words_of
from kpiloom.llm.near_duplicates import components, shingle_sets
from kpiloom.operators.ordering import numbered
from kpiloom.sources.tables import read_table

#: Fragments of the global order.
FRAGMENTS = 8
#: Members of a bucket that all others are compared with first.
LEADERS = 3
#: Numbers of 64 bits in a set's bitmap.
BITMAPS = 8

_JOB = "fragment-join"
_BITS = [f"bits_{part}" for part in range(BITMAPS)]


def _summaries(shingle_words: int, percent: int):
    """Of each text: the size of its set, two sums that only equal sets share, and its first shingles in hash order.

    A set that is alike enough to another has at most ``own`` shingles that the other lacks. The first shingles are a tenth
    of the set more than that.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hashes, starts = shingle_sets(words_of(pc.ascii_lower(batch.column("text"))), shingle_words)
            sizes = np.diff(starts)
            marks = []
            for spread in (hashes, mixed(hashes + np.uint64(1))):
                total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(spread, dtype=np.uint64)])
                marks.append((total[starts[1:]] - total[starts[:-1]]).view(np.int64))
            own = sizes - (sizes * percent + 99) // 100
            first = np.minimum(own + 1 + sizes // 10, sizes)
            ends = np.concatenate([[0], np.cumsum(first)])
            at = np.arange(ends[-1]) + np.repeat(starts[:-1] - ends[:-1], first)
            heads = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(hashes[at].view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes.astype(np.int64)), *map(pa.array, marks), heads], names=["doc_id", "n_shingles", "mark_a", "mark_b", "head"])

    return run


def _sets(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hashes, starts = shingle_sets(words_of(pc.ascii_lower(batch.column("text"))), shingle_words)
            width, n = 64 * BITMAPS, len(starts) - 1
            flips = np.bincount(np.repeat(np.arange(n), np.diff(starts)) * width + (mixed(hashes) % np.uint64(width)).astype(np.int64), minlength=n * width)
            bits = np.packbits((flips & 1).astype(np.uint8)).view(np.int64)
            columns = [pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(hashes.view(np.int64)))]
            columns += [pa.array(bits[part::BITMAPS]) for part in range(BITMAPS)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["id", "shingles", *_BITS])

    return run


def _needed(a: Column, b: Column, percent: int) -> Column:
    """Shingles that sets of sizes ``a`` and ``b`` have in common at least if they are alike enough."""
    return F.ceil((a + b) * percent / (100 + percent))


def _may_be_alike(x: str, y: str, percent: int) -> Column:
    """Whether the sizes and bitmaps of two sets allow enough likeness."""
    a, b = F.col(f"{x}.size"), F.col(f"{y}.size")
    differing = sum((F.bit_count(F.col(f"{x}.{bits}").bitwiseXOR(F.col(f"{y}.{bits}"))) for bits in _BITS), F.lit(0))
    return (100 * F.least(a, b) >= percent * F.greatest(a, b)) & (differing <= a + b - 2 * _needed(a, b, percent))


def shared_segments(sets: DataFrame) -> DataFrame:
    """The shingles of ``sets`` (id, shingles) that two sets or more hold, a row for each set and fragment: id, size, fragment, segment and the place of its first shingle.

    Places follow the global order from 1, rarest shingles first; those of a single set come before all others and have no row.
    """
    each = sets.select("id", F.size("shingles").cast("long").alias("size"), F.explode("shingles").alias("shingle"))
    known = each.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    shared = stored(each.join(known, "shingle"), _JOB)
    # The order (n, shingle) as one number: how many sets hold the shingle, and a fraction from its hash. It is cheaper to work out again than to store.
    rank = F.col("n") + F.col("shingle") / 2.0**64 + 0.5
    cuts = shared.agg(F.percentile_approx(rank, [i / FRAGMENTS for i in range(1, FRAGMENTS)], 1000)).first()[0] or []
    of_set = Window.partitionBy("id")
    place = F.col("size") - F.count("*").over(of_set) + F.row_number().over(of_set.orderBy("n", "shingle"))
    fragment = sum((F.when(rank > cut, 1).otherwise(0) for cut in sorted(set(cuts))), F.lit(0))
    placed = shared.select("id", "size", fragment.alias("fragment"), F.struct(place.alias("place"), "shingle").alias("at"))
    segments = placed.groupBy("id", "size", "fragment").agg(F.min("at.place").alias("first"), F.sort_array(F.collect_list("at"))["shingle"].alias("segment"))
    return stored(segments, _JOB)


def alike(pairs: DataFrame, segments: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, size_a, b, size_b) that are alike enough, from counts in each fragment summed per pair."""
    of_a = segments.select(F.col("id").alias("a"), "fragment", F.col("segment").alias("segment_a"))
    of_b = segments.select(F.col("id").alias("b"), "fragment", F.col("segment").alias("segment_b"))
    partial = pairs.join(of_a, "a").join(of_b, ["b", "fragment"]).withColumn("common", F.size(F.array_intersect("segment_a", "segment_b")))
    return partial.groupBy("a", "size_a", "b", "size_b").agg(F.sum("common").alias("common")).where(F.col("common") >= _needed(F.col("size_a"), F.col("size_b"), percent)).select("a", "b")


def _once(pairs: DataFrame) -> DataFrame:
    """Each pair of different sets (x, y: structs that begin with id and size) once, lower id first."""
    low, high = F.least("x", "y"), F.greatest("x", "y")
    return pairs.where(F.col("x.id") != F.col("y.id")).select(low["id"].alias("a"), low["size"].alias("size_a"), high["id"].alias("b"), high["size"].alias("size_b")).distinct()


def linked_groups(sets: DataFrame, percent: int) -> DataFrame:
    """id and component (the smallest id that links reach) of those ``sets`` (id, shingles, bitmap) that aren't their component's smallest."""
    segments = shared_segments(sets)
    each = segments.select("id", "size", "first", F.posexplode("segment").alias("after", "shingle")).withColumn("place", F.col("first") + F.col("after"))
    rare = each.where(F.col("place") <= F.col("size") - F.ceil(F.col("size") * percent / 100) + 1)
    rare = rare.join(sets.select("id", *_BITS), "id").select("shingle", "place", F.struct("id", "size", *_BITS).alias("set"))

    leaders = rare.groupBy("shingle").agg(F.array(*(F.min(F.struct(F.xxhash64("set.id", F.lit(i)), "set"))["set"] for i in range(LEADERS))).alias("leaders"), F.count("*").alias("n")).where("n > 1")
    with_leaders = rare.join(leaders, "shingle").select(F.col("set").alias("x"), F.explode("leaders").alias("y"))
    links = stored(alike(_once(with_leaders.where(_may_be_alike("x", "y", percent))), segments, percent), _JOB)
    groups = components(links)

    # Sets that meet in the rare end but are in different groups so far. In each such pair one set at least is outside its bucket's main group.
    grouped = rare.join(groups.withColumnRenamed("id", "linked"), F.col("set.id") == F.col("linked"), "left").select("shingle", "place", "set", F.coalesce("component", "set.id").alias("component"))
    grouped = stored(grouped, _JOB)
    main = grouped.groupBy("shingle", "component").agg(F.count("*").alias("n")).groupBy("shingle").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.count("*").alias("groups")).where("groups > 1")
    outside = grouped.join(main, "shingle").where("component != main").alias("o")
    needed = _needed(F.col("o.set.size"), F.col("i.set.size"), percent)
    in_reach = (F.col("o.place") <= F.col("o.set.size") - needed + 1) & (F.col("i.place") <= F.col("i.set.size") - needed + 1)
    met = outside.join(grouped.alias("i"), (F.col("o.shingle") == F.col("i.shingle")) & (F.col("o.component") != F.col("i.component")) & in_reach & _may_be_alike("o.set", "i.set", percent))
    more = stored(alike(_once(met.select(F.col("o.set").alias("x"), F.col("i.set").alias("y"))), segments, percent), _JOB)
    return groups if more.isEmpty() else components(links.union(more))


def similar_documents(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Groups documents by links between shingle sets with a Jaccard likeness of ``percent`` or more. No such link is missed.

    ``documents`` needs an integer doc_id, and text. Returns doc_id, n_shingles and component_id (the smallest doc_id that links
    reach, its own included). A-Z count as lower case. A text with fewer than ``shingle_words`` words is one shingle; one without
    words, or null, has an empty set and links with nothing. If doc_ids repeat or are null, each row is a document of its own,
    and a component is still named by its smallest doc_id (null before all others). No documents: no rows.
    """
    if not documents.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        rows = numbered(documents.select(F.col("doc_id").cast("long").alias("named"), "text"), [F.asc("named"), F.xxhash64("text")], "doc_id")
        names = rows.select(F.col("doc_id").alias("number"), "named")
        found = similar_documents(rows, shingle_words, percent).join(names, F.col("doc_id") == F.col("number")).select("component_id", F.col("named").alias("doc_id"), "n_shingles")
        return found.join(names, F.col("component_id") == F.col("number")).select("doc_id", "n_shingles", F.col("named").alias("component_id"))
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    summary = stored(docs.mapInArrow(_summaries(shingle_words, percent), "doc_id long, n_shingles long, mark_a long, mark_b long, head array<long>"), _JOB)
    same = ["n_shingles", "mark_a", "mark_b"]
    of_class = summary.where("n_shingles > 0").groupBy(same)
    classes = stored(of_class.agg(F.min("doc_id").alias("id")), _JOB)

    # Only shingles that a single class has among its first ones are traced back to it, so a very common one is a count and no long list.
    heads = of_class.agg(F.min("doc_id").alias("id"), F.first("head").alias("head")).select("id", F.explode("head").alias("shingle"))
    own = heads.groupBy("shingle").agg(F.count("*").alias("n"), F.min("id").alias("id")).where("n = 1").groupBy("id").agg(F.count("*").alias("own"))
    may_lack = F.col("n_shingles") - F.ceil(F.col("n_shingles") * percent / 100)
    partnered = stored(classes.join(own, "id", "left").where(F.coalesce("own", F.lit(0)) <= may_lack).select(F.col("id").alias("doc_id")), _JOB)
    sets = stored(docs.join(partnered, "doc_id", "left_semi").mapInArrow(_sets(shingle_words), ", ".join(["id long", "shingles array<long>", *(f"{bits} long" for bits in _BITS)])), _JOB)

    whole = classes.join(linked_groups(sets, percent), "id", "left").select(*(F.col(c).alias(f"of_{c}") for c in same), F.coalesce("component", "id").alias("component"))
    return summary.join(whole, [F.col(c) == F.col(f"of_{c}") for c in same], "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def similar_document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of similar documents that each document belongs to, on five-word shingles."""
    return similar_documents(read_table(spark, sf_dir, "documents"))
