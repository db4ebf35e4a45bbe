"""Quality rules: does a document's make-up diverge from its language's?

Each document gets two histograms: how its characters fall into classes, and how
often it uses each common word, with all other words as one more class. Both are compared, by
Jensen-Shannon distance, with the mean histograms of all documents of that
language that pass the plain repetition and length rules. The fewer words a document
has, the further chance alone takes its word histogram from its language's, so
short ones may lie further away.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.llm.batches import packed_codes, slices, stored, sums, words_of
from kpiloom.sources.tables import read_table

#: The most frequent function words of each language.
COMMON_WORDS = {
    "en": "the of and to a in is that it for was on are as with be at by this from".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als".split(),
    "fr": "de la le et les des en un du une que est pour qui dans a par plus pas au".split(),
    "es": "de la que el en y a los se del las un por con no una su para es al".split(),
}
SYMBOLS = b"#*$%&|<>"
CLASSES = ("lower", "upper", "digit", "space", "stop", "symbol", "other_ascii", "beyond_ascii")

#: Largest distance from the language's histogram that still passes, and the words a document needs to be compared.
MAX_CLASS_DISTANCE, MIN_CLASS_WORDS = 0.3, 50
MAX_WORD_DISTANCE, MIN_WORD_COUNT = 0.3, 50
#: Below so many words the limit of the word distance grows. Chance adds about 3.6 / n to the square of the distance of n words
#: (20 common words in use); half of that is allowed for, since with all of it short texts without any common word would pass.
LONG_TEXT_WORDS, WORD_NOISE = 200, 1.8

BASE = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def _byte_classes() -> np.ndarray:
    of = np.full(256, CLASSES.index("other_ascii"), np.int64)
    of[128:192] = -1  # later bytes of a character
    of[192:] = CLASSES.index("beyond_ascii")
    for name, chars in (
        ("lower", b"abcdefghijklmnopqrstuvwxyz"),
        ("upper", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        ("digit", b"0123456789"),
        ("space", b" \t\n\v\f\r"),
        ("stop", b".,;:!?'\"()-"),
        ("symbol", SYMBOLS),
    ):
        of[list(chars)] = CLASSES.index(name)
    return of


def _shares(counts: np.ndarray) -> pa.Array:
    """Each row of ``counts`` as shares of its sum; null where that is 0."""
    totals = counts.sum(1)
    return pa.array([row / total if total else None for row, total in zip(counts, totals, strict=True)], pa.list_(pa.float64()))


def _measures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    classes, vocabulary = _byte_classes(), sorted({w for ws in COMMON_WORDS.values() for w in ws})
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    for batch in slices(batches, "text"):
        n, texts = len(batch), pc.fill_null(batch.column("text"), "")
        words = words_of(texts)
        text_of, ids = words.text_of, words.ids

        # Words inside a three-word window that occurs again in the same text.
        covered = np.zeros(len(ids) + 2, bool)
        if len(ids) > 2:
            whole = np.flatnonzero(text_of[2:] == text_of[:-2])
            _, group, times = np.unique(packed_codes(text_of[whole], ids[whole], ids[whole + 1], ids[whole + 2]), return_inverse=True, return_counts=True)
            again = whole[times[group] > 1]
            covered[again] = covered[again + 1] = covered[again + 2] = True

        lines = pc.split_pattern(texts, "\n")
        line_of = np.repeat(np.arange(n), pc.list_value_length(lines).to_numpy(zero_copy_only=False))
        coded = lines.flatten().dictionary_encode()
        filled = pc.match_substring_regex(coded.dictionary, r"[^\x20\x09-\x0D]").to_numpy(zero_copy_only=False)
        line_ids = coded.indices.to_numpy(zero_copy_only=False)
        keep = filled[line_ids] if len(line_ids) else np.zeros(0, bool)
        line_of, line_ids = line_of[keep], line_ids[keep]
        first = np.unique(packed_codes(line_of, line_ids), return_index=True)[1]
        duplicates = np.bincount(line_of, minlength=n) - np.bincount(line_of[first], minlength=n)

        sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
        starts = np.concatenate([[0], np.cumsum(sizes)])
        raw = np.frombuffer(b"".join(pc.cast(texts, pa.binary()).to_pylist()), np.uint8)
        kind, byte_text = classes[raw], np.repeat(np.arange(n), sizes)
        real = kind >= 0
        histogram = np.bincount(byte_text[real] * len(CLASSES) + kind[real], minlength=n * len(CLASSES)).reshape(n, -1)

        place = pc.fill_null(pc.index_in(pc.utf8_lower(words.distinct), pa.array(vocabulary)), -1).to_numpy(zero_copy_only=False)
        common = place[ids] if len(ids) else np.zeros(0, np.int64)
        common[common < 0] = len(vocabulary)
        usage = np.bincount(text_of * (len(vocabulary) + 1) + common, minlength=n * (len(vocabulary) + 1)).reshape(n, -1)

        chars = pc.utf8_length(words.distinct).to_numpy(zero_copy_only=False)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                batch.column("lang"),
                *(
                    pa.array(np.asarray(x, np.int64))
                    for x in (words.counts, sums(chars[ids] if len(ids) else ids, words.starts), sums(is_symbol[raw], starts), duplicates, sums(covered[: len(ids)], words.starts))
                ),
                _shares(histogram),
                _shares(usage),
            ],
            names=["doc_id", "lang", *(c.split()[0] for c in BASE.split(", ")), "classes", "common"],
        )


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) between two arrays of shares of equal length."""

    def part(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(F.lit(0.0))

    terms = F.zip_with(p, q, lambda x, y: part(x, y) + part(y, x))
    divergence = F.aggregate(terms, F.lit(0.0), lambda a, x: a + x) / 2
    return F.sqrt(F.when(divergence < 0, F.lit(0.0)).otherwise(divergence))


def max_word_distance(n_words: Column) -> Column:
    """The largest word distance that passes in a document of ``n_words`` words."""
    noise = WORD_NOISE * (1 / F.least(n_words, F.lit(LONG_TEXT_WORDS)) - 1 / LONG_TEXT_WORDS)
    return F.sqrt(MAX_WORD_DISTANCE**2 + noise)


def divergence_rules(documents: DataFrame) -> DataFrame:
    """Judges every document by repetition, length and how far its make-up is from its language's.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    kept, class_distance and word_distance. Whole texts are read. A null or empty text has no words
    and fails. Documents without a language form a group of their own. A distance is null where
    the document is too short for it or its language has no document that passes the plain rules.
    Repeated rows each get a result; further columns are ignored.
    """
    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, lang string, {BASE}, classes array<double>, common array<double>"
    measured = stored(documents.select("doc_id", F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text")).mapInArrow(_measures, schema), "divergence-rules").withColumn(
        "base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    )

    def mean(name: str, size: int) -> Column:
        return F.array(*(F.avg(F.col(name)[i]) for i in range(size))).alias(f"{name}_reference")

    vocabulary = {word for words in COMMON_WORDS.values() for word in words}
    references = measured.where(~F.col("base_failed")).groupBy(F.col("lang").alias("of_lang")).agg(mean("classes", len(CLASSES)), mean("common", len(vocabulary) + 1))
    compared = measured.join(references, F.col("lang").eqNullSafe(F.col("of_lang")), "left").withColumns(
        {
            "class_distance": F.when(F.col("n_words") >= MIN_CLASS_WORDS, jensen_shannon(F.col("classes"), F.col("classes_reference"))),
            "word_distance": F.when(F.col("n_words") >= MIN_WORD_COUNT, jensen_shannon(F.col("common"), F.col("common_reference"))),
        }
    )
    diverges = (F.coalesce("class_distance", F.lit(0.0)) > MAX_CLASS_DISTANCE) | F.coalesce(F.col("word_distance") > max_word_distance(F.col("n_words")), F.lit(False))
    return compared.select("doc_id", *(c.split()[0] for c in BASE.split(", ")), "base_failed", (~F.col("base_failed") & ~diverges).alias("kept"), "class_distance", "word_distance")


def document_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's repetition figures and whether its make-up passes as its language's."""
    return divergence_rules(read_table(spark, sf_dir, "documents"))
