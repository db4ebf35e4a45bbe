"""SentencePiece encoding and decoding: an Aho-Corasick automaton over the pieces drives the Viterbi search.

One pass over a text reports, at every position, all pieces that end there; each relaxes the best score
of its end. A character that no piece covers costs more than any piece and is written as its bytes. No piece of the
vocabulary crosses from a letter to a following space mark, so a text is searched word by word and each distinct word once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.llm.batches import slices
from kpiloom.sources.tables import read_table

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
#: Space marks and what follows them up to the next.
WORD = re.compile(f"{SPACE}+[^{SPACE}]*")
#: How much worse than the worst piece a character without one is.
UNKNOWN_PENALTY = 10.0
#: Words whose pieces a task remembers.
REMEMBERED = 500_000


class PieceTokenizer:
    """Encodes and decodes with the pieces and scores of a SentencePiece model that falls back to bytes."""

    def __init__(self, model: bytes):
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.automaton, self.bytes = ahocorasick.Automaton(), {}
        self.texts: list[bytes] = []
        scores = []
        for i in range(pieces.get_piece_size()):
            piece = pieces.id_to_piece(i)
            if pieces.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
                self.texts.append(bytes([int(piece[3:5], 16)]))
            elif pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_unused(i):
                self.texts.append(b"")
            else:
                self.automaton.add_word(piece, (len(piece), pieces.get_score(i), i))
                self.texts.append(piece.replace(SPACE, " ").encode())
                scores.append(pieces.get_score(i))
                if SPACE in piece.lstrip(SPACE):
                    raise ValueError(f"a piece crosses a word: {piece}")
        self.automaton.make_automaton()
        self.unknown = min(scores) - UNKNOWN_PENALTY
        self.known: dict[str, list[int]] = {}

    def _best(self, word: str) -> list[int]:
        """The pieces of ``word`` with the highest sum of scores; of equal sums the longest last piece."""
        score, back = [0.0] + [-np.inf] * len(word), [(0, -1)] * (len(word) + 1)
        done = 0  # all positions up to here have had their unknown character considered

        def settle(upto: int) -> None:
            nonlocal done
            while done < upto:
                done += 1
                if score[done - 1] + self.unknown > score[done]:
                    score[done], back[done] = score[done - 1] + self.unknown, (done - 1, -1)

        for last, (size, value, piece) in self.automaton.iter(word):
            end = last + 1
            settle(end - 1)
            if score[end - size] + value > score[end]:
                score[end], back[end] = score[end - size] + value, (end - size, piece)
        settle(len(word))
        ids: list[int] = []
        end = len(word)
        while end:
            start, piece = back[end]
            ids += [piece] if piece >= 0 else [self.bytes[b] for b in reversed(word[start:end].encode("utf-8", "replace"))]
            end = start
        return ids[::-1]

    def encode(self, text: str) -> list[int]:
        """Ids of a text; an empty text has none."""
        ids: list[int] = []
        for word in WORD.findall(SPACE + text.replace(" ", SPACE)) if text else ():
            ids += self._remembered(word)
        return ids

    def _remembered(self, word: str) -> list[int]:
        if (found := self.known.get(word)) is None:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            found = self.known[word] = self._best(word)
        return found

    def decode(self, ids: pa.ListArray) -> list[str]:
        """The text of each list of ids, without the space that encoding puts in front; a null list has an empty one."""
        starts = ids.offsets.to_numpy()
        own = ids.values.slice(starts[0], starts[-1] - starts[0])  # the values of a slice are those of the whole array
        pieces = pa.ListArray.from_arrays(pa.array(starts - starts[0]), pa.array(self.texts, pa.binary()).take(own))
        return [text.decode("utf-8", "replace").removeprefix(" ") for text in pc.binary_join(pieces, b"").to_pylist()]


def encoded(documents: DataFrame, model_file: str) -> DataFrame:
    """doc_id and the ids of every text, as an array; a null text is encoded as an empty one."""
    with open(model_file, "rb") as file:
        model = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = PieceTokenizer(model)
        for batch in slices(batches, "text"):
            ids = [np.array(tokenizer.encode(text or ""), np.int32) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.list_(pa.int32()))], names=["doc_id", "ids"])

    doc_id = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, f"doc_id {doc_id}, ids array<int>")


def decoded(tokens: DataFrame, model_file: str) -> DataFrame:
    """doc_id, ids and the text of every row of ids; null ids give an empty text."""
    with open(model_file, "rb") as file:
        model = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = PieceTokenizer(model)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("ids"), pa.array(tokenizer.decode(part.column("ids")), pa.string())], names=["doc_id", "ids", "text"])

    doc_id = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.select("doc_id", "ids").mapInArrow(run, f"doc_id {doc_id}, ids array<int>, text string")


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's piece ids, how many there are, and the text that they decode to."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    pieces = decoded(encoded(read_table(spark, sf_dir, "documents"), model_file), model_file)
    return pieces.select("doc_id", F.size("ids").alias("n_pieces"), "ids", "text")
