"""Packing of token sequences by shortest-pack-first over the length histogram.

Only the histogram of lengths reaches the planner, so its work doesn't grow with the
corpus. It takes lengths longest first and adds a piece to each of a group of equal packs,
the emptiest with room first. As documents may be cut, the emptiest packs are then taken apart and
their documents laid end to end into the gaps of the others, which leaves at most one pack partly empty.
Documents get a rank among those of equal length and look up where the plan puts that rank.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kpiloom.llm.batches import slices, stored, words_of
from kpiloom.sources.tables import read_table

LENGTH = 2048
VOCABULARY = "word_bpe_49k.json"
#: Written after each document's own tokens.
END = 1
#: Hash parts that documents are ranked in.
PARTS = 4096
#: A worker remembers the tokens of the words it met last, of at least so many and about twice as many at most.
REMEMBERED = 200_000
#: Stands between words that are encoded together; its one token occurs in no word without it.
MARK = "|"
TEXT_BYTES = 2 << 20
#: Documents sent to a Python worker at once.
BATCH_ROWS = 500


@dataclass
class PackPlan:
    """Where each rank of each length goes.

    ``places``: (length, first rank, ranks, pack, offset), one rank a pack from ``pack`` on.
    ``laid``: (length, first rank, ranks, position): laid end to end from ``position`` on.
    ``gaps``: (position, size, packs, pack, offset): what is laid there fills these packs one after the other.
    """

    packs: int = 0
    places: list[tuple[int, int, int, int, int]] = field(default_factory=list)
    laid: list[tuple[int, int, int, int]] = field(default_factory=list)
    gaps: list[tuple[int, int, int, int, int]] = field(default_factory=list)


def plan_packs(histogram: dict[int, int], capacity: int) -> PackPlan:
    """Packs ``histogram[length]`` documents of each length (1 to ``capacity``)."""
    rooms: dict[int, list[tuple[int, list[tuple[int, int]]]]] = defaultdict(list)  # free tokens: (packs, [(length, first rank)])
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            free = max((size for size, groups in rooms.items() if groups), default=0)
            if free >= length:
                packs, items = rooms[free].pop()
                placed = min(packs, left)
                if placed < packs:
                    rooms[free].append((packs - placed, [(size, first + placed) for size, first in items]))
                rooms[free - length].append((placed, [*items, (length, rank)]))
            else:
                each = min(capacity // length, left)
                packs = left // each
                placed = each * packs
                rooms[capacity - each * length].append((packs, [(length, rank + i * packs) for i in range(each)]))
            rank, left = rank + placed, left - placed

    plan, position = PackPlan(), 0
    groups = [(free, packs, items) for free in sorted(rooms) for packs, items in rooms[free]]
    spare = -(-sum(free * packs for free, packs, _ in groups) // capacity)  # packs that the gaps of all can take in
    while spare:
        free, packs, items = groups.pop()
        apart = min(spare, packs)
        for length, first in items:
            plan.laid.append((length, first + packs - apart, apart, position))
            position += length * apart
        if apart < packs:
            groups.append((free, packs - apart, items))
        spare -= apart
    filled = 0
    for free, packs, items in groups:
        offset = 0
        for length, first in items:
            plan.places.append((length, first, packs, plan.packs, offset))
            offset += length
        if free:
            plan.gaps.append((filled, free, packs, plan.packs, offset))
            filled += free * packs
        plan.packs += packs
    if position > filled:
        plan.gaps.append((filled, capacity, 1, plan.packs, 0))
        plan.packs += 1
    return plan


class Placer:
    """Looks up the pieces of one document in a plan."""

    def __init__(self, plan: PackPlan):
        rows = sorted([(*row, True) for row in plan.places] + [(*row, 0, False) for row in plan.laid])
        self.rows, self.keys = rows, np.array([(length << 48) + first for length, first, *_ in rows], np.int64)
        self.gaps, self.positions = plan.gaps, np.array([gap[0] for gap in plan.gaps], np.int64)

    def pieces(self, length: int, rank: int) -> Iterator[tuple[int, int, int, int]]:
        """(start, size, pack, offset) of each piece of the document of this length and rank."""
        _, first, _, target, offset, whole = self.rows[int(np.searchsorted(self.keys, (length << 48) + rank, side="right")) - 1]
        if whole:
            yield 0, length, target + rank - first, offset
            return
        position, start = target + (rank - first) * length, 0
        while start < length:
            begins, size, _, pack, offset = self.gaps[int(np.searchsorted(self.positions, position, side="right")) - 1]
            turn, used = divmod(position - begins, size)
            part = min(length - start, size - used)
            yield start, part, pack + turn, offset + used
            start, position = start + part, position + part


class WordTokenizer:
    """Token ids of whole texts, for a tokenizer that never joins characters across white space.

    Each distinct word is encoded once; A-Z count as lower case and a full stop or comma after a letter stands alone.
    Texts for which that doesn't hold, because they spell out a special token or have a letter whose lower case is two characters, are encoded whole.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.unsplit = "|".join(re.escape(token) for token in ["\u0130", *(token.content for token in self.tokenizer.get_added_tokens_decoder().values())])
        self.mark = self.tokenizer.encode(MARK, add_special_tokens=False).ids[0]
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _ids(self, words: list[str]) -> list[bytes]:
        """Each word's ids, as bytes of unsigned 32-bit numbers."""
        if len(self.known) > REMEMBERED:
            self.known, self.older = {}, self.known
        missing = [word for word in dict.fromkeys(words) if word not in self.known]
        self.known.update((word, self.older[word]) for word in missing if word in self.older)
        new = [word for word in missing if word not in self.known]
        plain = [word for word in new if MARK not in word]
        for at in range(0, len(plain), 500):  # many words in one text cost less than a text for each
            part = plain[at : at + 500]
            ids = np.array(self.tokenizer.encode_batch_fast([f" {MARK} ".join(part)], add_special_tokens=False)[0].ids + [self.mark], np.uint32)
            ends = np.flatnonzero(ids == self.mark)
            raw, begin = ids.tobytes(), 0
            for word, end in zip(part, ends.tolist(), strict=True):
                self.known[word] = raw[4 * begin : 4 * end]
                begin = end + 1
        for word in new:
            if MARK in word:
                self.known[word] = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, np.uint32).tobytes()
        return [self.known[word] for word in words]

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; a null text has none."""
        ids, starts = self._encode_words(texts)
        found = [ids[a:b] for a, b in zip(starts[:-1], starts[1:], strict=True)]
        for at in pc.indices_nonzero(pc.fill_null(pc.match_substring_regex(texts, self.unsplit), False)).to_pylist():
            self.tokenizer.encode_special_tokens = False
            found[at] = np.array(self.tokenizer.encode(texts[at].as_py(), add_special_tokens=False).ids, np.uint32)
            self.tokenizer.encode_special_tokens = True
        return found

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's begin."""
        words = words_of(texts)
        lower = pc.ascii_lower(words.distinct)
        core = pc.utf8_rtrim(lower, ".,")
        apart = pc.match_substring_regex(core, r"\pL$")
        tail = pc.if_else(apart, pc.replace_substring_regex(lower, r"^.*?([.,]*)$", r"\1"), "")
        tails = {text: np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32).tobytes() for text in tail.unique().to_pylist()}
        parts = [front + tails[back] for front, back in zip(self._ids(pc.if_else(apart, core, lower).to_pylist()), tail.to_pylist(), strict=True)]
        sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
        flat, begins = np.frombuffer(b"".join(parts), np.uint32), np.cumsum(sizes) - sizes
        counts = sizes[words.ids]
        ends = np.concatenate([[0], np.cumsum(counts)])
        return flat[np.arange(ends[-1]) - np.repeat(ends[:-1] - begins[words.ids], counts)], ends[words.starts]


@lru_cache(1)
def word_tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


def tokenized(documents: DataFrame, vocabulary_file: str, end: int = END) -> DataFrame:
    """``documents`` (doc_id, text) as doc_id, n_tokens and ids (binary, two or four bytes each), with ``end`` after each text."""
    with open(vocabulary_file, encoding="utf-8") as file:
        definition = file.read()
    kind = np.uint16 if Tokenizer.from_str(definition).get_vocab_size() <= 1 << 16 else np.uint32

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks use the cores already
        tokenizer = word_tokenizer(definition)
        for batch in slices(batches, "text", TEXT_BYTES):
            own = [np.append(ids, end).astype(kind) for ids in tokenizer.encode(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(list(map(len, own)), pa.int64()), pa.array([x.tobytes() for x in own], pa.binary())], names=["doc_id", "n_tokens", "ids"])

    doc_id = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, f"doc_id {doc_id}, n_tokens long, ids binary")


def packed_pieces(documents: DataFrame, vocabulary_file: str, length: int = LENGTH) -> DataFrame:
    """Packs all documents into sequences of at most ``length`` tokens.

    Returns a row for each piece: doc_id, start (its document's tokens before it), length, doc_tokens, sequence_id,
    offset (where it begins in the sequence) and tokens (binary, unsigned 32-bit little-endian ids). A
    document longer than a sequence fills whole ones first. A null or empty text is its end token. Repeated rows are packed
    each for itself. All sequences but one at most are full.
    """
    tokens = stored(tokenized(documents, vocabulary_file).withColumn("row", F.monotonically_increasing_id()), "packing", BATCH_ROWS)
    slim = tokens.select("row", F.pmod(F.xxhash64("row"), F.lit(PARTS)).alias("part"), (F.col("n_tokens") % length).alias("rest"), F.floor(F.col("n_tokens") / length).alias("whole"))
    counts = stored(slim.groupBy("part", "rest").agg(F.count("*").alias("n"), F.sum("whole").alias("whole")), "packing")
    histogram = {row["rest"]: row["n"] for row in counts.groupBy("rest").agg(F.sum("n").alias("n")).collect() if row["rest"]}
    plan = plan_packs(histogram, length)

    earlier = counts.select("part", "rest", (F.sum("n").over(Window.partitionBy("rest").orderBy("part")) - F.col("n")).alias("before"))
    by_part = counts.groupBy("part").agg(F.sum("whole").alias("whole"))
    earlier_whole = by_part.select("part", (F.sum("whole").over(Window.orderBy("part")) - F.col("whole")).alias("whole_before"))
    in_part = Window.partitionBy("part").orderBy("row")
    ranked = (
        slim.withColumn("whole_rank", F.sum("whole").over(in_part) - F.col("whole"))
        .withColumn("rank", F.row_number().over(Window.partitionBy("part", "rest").orderBy("row")) - 1)
        .join(earlier, ["part", "rest"])
        .join(earlier_whole, "part")
        .select("row", (F.col("rank") + F.col("before")).alias("rank"), (F.col("whole_rank") + F.col("whole_before")).alias("whole_rank"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        placer = Placer(plan)
        for batch in slices(batches, "ids", TEXT_BYTES):
            places, rows = [], []
            columns = (batch.column(name).to_pylist() for name in ("n_tokens", "ids", "rank", "whole_rank"))
            for at, (n, raw, rank, whole_rank) in enumerate(zip(*columns, strict=True)):
                ids = np.frombuffer(raw, np.uint16 if len(raw) == 2 * n else np.uint32).astype("<u4")
                whole, rest = divmod(n, length)
                pieces = [(i * length, length, plan.packs + whole_rank + i, 0) for i in range(whole)]
                if rest:
                    pieces += [(whole * length + start, size, pack, offset) for start, size, pack, offset in placer.pieces(rest, rank)]
                places += [at] * len(pieces)
                rows += [(start, size, n, pack, offset, ids[start : start + size].tobytes()) for start, size, pack, offset in pieces]
            kinds = [pa.int64()] * 5 + [pa.binary()]
            columns = zip(*rows, strict=True) if rows else [[]] * 6
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(places, pa.int64())), *(pa.array(list(c), kind) for c, kind in zip(columns, kinds, strict=True))],
                names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "tokens"],
            )

    doc_id = documents.schema["doc_id"].dataType.simpleString()
    return tokens.join(ranked, "row").select("doc_id", "n_tokens", "ids", "rank", "whole_rank").mapInArrow(
        run, f"doc_id {doc_id}, start long, length long, doc_tokens long, sequence_id long, offset long, tokens binary"
    )


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences, with a checksum of its tokens."""
    pieces = packed_pieces(read_table(spark, sf_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
