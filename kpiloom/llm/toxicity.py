"""Toxicity scores from a small convolutional text classifier, trained in numpy.

A word's embedding is the mean of the vectors that its letter groups and the word itself hash
to, so inflected and compounded forms share most of it. Filters of one, two and three
words run over the whole text; the largest response of each is kept and weighed by a logistic layer.
Texts of different languages need different cut-offs. Each language's is
set on documents that training didn't see, and scores are shifted so that it falls on ``THRESHOLD``.
The language is guessed from function words in the text.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpiloom.llm.batches import Words, mixed, packed_codes, slices, words_of
from kpiloom.llm.divergence_rules import COMMON_WORDS
from kpiloom.sources.tables import read_table

THRESHOLD = 0.3
#: Labelled documents of each class that the classifier is fitted on, at most.
SAMPLE = {1: 2000, 0: 4000}
BUCKETS, DIMENSIONS, FILTERS, WIDTHS, GRAM = 1 << 16, 8, 8, (1, 2, 3), 5
STEPS, BATCH, RATE = 700, 32, 0.03
#: Features of fewer training texts keep a vector of zeros: what they would learn doesn't carry over.
LEAST_TEXTS = 6

LANGUAGES = sorted(COMMON_WORDS)


def word_features(distinct: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of each word, and where each word's begin: its letter groups and the whole word.

    Case and surrounding punctuation don't count.
    """
    words = pc.utf8_trim(pc.utf8_lower(distinct), ".,;:!?\"'()[]{}<>|#*$%&-").to_pylist()
    lengths = np.fromiter((len(w) + 2 for w in words), np.int64, len(words))
    tail = "\0" * (GRAM - 1)
    points = np.frombuffer("".join(f"<{w}>{tail}" for w in words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    begins = np.concatenate([[0], np.cumsum(lengths + GRAM - 1)])[:-1]
    groups = np.maximum(lengths - GRAM + 1, 1)
    starts = np.concatenate([[0], np.cumsum(groups + 1)])
    word_of = np.repeat(np.arange(len(words)), groups)
    at = np.arange(len(word_of)) - np.repeat(np.cumsum(groups) - groups, groups) + begins[word_of]
    code = np.zeros(len(at), np.uint64)
    for step in range(GRAM):
        code = mixed(code * np.uint64(31) + points[at + step])
    features = np.empty(starts[-1], np.int64)
    whole = np.add.reduceat(code, np.cumsum(groups) - groups) if len(words) else code
    features[starts[1:] - 1] = mixed(whole) % np.uint64(BUCKETS)
    rest = np.ones(len(features), bool)
    rest[starts[1:] - 1] = False
    features[rest] = code % np.uint64(BUCKETS)
    return features, starts


def _padded(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Word places with room for the widest filter behind each text; the room holds the place after the last word."""
    room = max(WIDTHS) - 1
    starts = words.starts + room * np.arange(len(words.starts))
    ids = np.full(starts[-1] + room, len(words.distinct), np.int64)
    ids[np.arange(len(words.ids)) + room * words.text_of] = words.ids
    return ids, starts


def guessed_languages(words: Words) -> np.ndarray:
    """For each text the place in ``LANGUAGES`` whose function words it uses most."""
    lower = pc.utf8_lower(words.distinct)
    known = np.stack([pc.is_in(lower, pa.array(COMMON_WORDS[name])).to_numpy(zero_copy_only=False) for name in LANGUAGES], 1).astype(np.int64)
    uses = np.zeros((len(words.counts), len(LANGUAGES)), np.int64)
    for place in range(len(LANGUAGES)):
        uses[:, place] = np.bincount(words.text_of, known[words.ids, place], len(words.counts))
    return uses.argmax(1)


@dataclass
class ConvolutionalClassifier:
    """Embedding table, filters by (width, position in the window), and the logistic layer."""

    embeddings: np.ndarray
    filters: list[np.ndarray]
    biases: np.ndarray
    weights: np.ndarray
    bias: float = 0.0
    cuts: dict[int, float] = field(default_factory=dict)

    @classmethod
    def fresh(cls, seed: int = 7) -> ConvolutionalClassifier:
        random = np.random.default_rng(seed)
        return cls(
            random.normal(0, 0.02, (BUCKETS, DIMENSIONS)).astype(np.float32),
            [random.normal(0, 0.4, (width, DIMENSIONS, FILTERS)).astype(np.float32) for width in WIDTHS],
            np.zeros((len(WIDTHS), FILTERS), np.float32),
            random.normal(0, 0.3, (len(WIDTHS), FILTERS)).astype(np.float32),
        )

    def word_vectors(self, features: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """One row a word, and a last row of zeros for places without a word."""
        vectors = np.zeros((len(starts), DIMENSIONS), np.float32)
        if len(starts) > 1:
            vectors[:-1] = np.add.reduceat(self.embeddings[features], starts[:-1]) / np.diff(starts)[:, None]
        return vectors

    def responses(self, vectors: np.ndarray, ids: np.ndarray, width: int) -> np.ndarray:
        """Response of each filter of one width at each place."""
        out = np.tile(self.biases[width], (len(ids), 1))
        for step, weights in enumerate(self.filters[width]):
            out[: len(ids) - step] += (vectors @ weights)[ids[step:]]
        return out

    def logits(self, words: Words) -> np.ndarray:
        vectors = self.word_vectors(*word_features(words.distinct))
        ids, starts = _padded(words)
        total = np.full(len(words.counts), self.bias)
        for width in range(len(WIDTHS)):
            pooled = np.maximum(np.maximum.reduceat(self.responses(vectors, ids, width), starts[:-1]), 0)
            total += pooled @ self.weights[width]
        return total

    def scores(self, words: Words) -> np.ndarray:
        """Probabilities, shifted so that each language's cut-off is at ``THRESHOLD``."""
        cuts = np.array([self.cuts.get(place, self.cuts.get(-1, 0.0)) for place in range(len(LANGUAGES))])
        shifted = self.logits(words) - cuts[guessed_languages(words)] + np.log(THRESHOLD / (1 - THRESHOLD))
        return 1 / (1 + np.exp(-np.clip(shifted, -40, 40)))


def _best_cut(logits: np.ndarray, labels: np.ndarray) -> float:
    """The cut-off with the highest F1, in the middle of the gap that it lies in."""
    order = np.argsort(-logits, kind="stable")
    hits = np.cumsum(labels[order])
    f1 = 2 * hits / (np.arange(1, len(order) + 1) + labels.sum())
    at = int(f1.argmax())
    below = logits[order[at + 1]] if at + 1 < len(order) else logits[order[at]] - 1
    return float((logits[order[at]] + below) / 2)


def train(texts: list[str], labels: list[int], seed: int = 7) -> ConvolutionalClassifier:
    """Fits the classifier on four fifths of the texts and sets its cut-offs on the others.

    Without both classes it returns a classifier that gives every text the same score below ``THRESHOLD``.
    """
    model, random = ConvolutionalClassifier.fresh(seed), np.random.default_rng(seed)
    target = np.asarray(labels, np.float32)
    if len(set(labels)) < 2:
        model.weights[:] = 0
        model.cuts = {-1: 1.0}
        return model
    order = random.permutation(len(texts))
    held, used = order[: len(order) // 5], order[len(order) // 5 :]
    words = words_of(pa.array(texts, pa.string()))
    features, feature_starts = word_features(words.distinct)
    feature_counts = np.diff(feature_starts)
    texts_with_word = np.bincount(np.unique(packed_codes(words.text_of, words.ids)) % (int(words.ids.max(initial=0)) + 1), minlength=len(words.distinct))
    learned = np.bincount(features, np.repeat(texts_with_word, feature_counts), BUCKETS) >= LEAST_TEXTS
    model.embeddings[~learned] = 0
    squares = {name: 1e-6 for name in ("embeddings", "biases", "weights", "bias")} | {width: 1e-6 for width in range(len(WIDTHS))}
    squares["embeddings"] = np.full(BUCKETS, 1e-6, np.float32)

    queue = np.empty(0, np.int64)
    for _ in range(STEPS):
        if len(queue) < BATCH:
            queue = np.concatenate([queue, random.permutation(used)])
        texts_now, queue = queue[:BATCH], queue[BATCH:]
        spans = [words.ids[words.starts[i] : words.starts[i + 1]] for i in texts_now]
        own, local = np.unique(np.concatenate(spans), return_inverse=True)
        counts = feature_counts[own]
        begins = np.concatenate([[0], np.cumsum(counts)])
        flat = features[np.arange(begins[-1]) - np.repeat(begins[:-1] - feature_starts[own], counts)]
        batch = Words(np.concatenate([[0], np.cumsum([len(s) for s in spans])]), local, own)
        vectors = model.word_vectors(flat, begins)
        ids, starts = _padded(batch)
        text_of = np.repeat(np.arange(len(spans)), np.diff(np.append(starts[:-1], len(ids))))

        best, places, logits = [], [], np.full(len(spans), model.bias)
        for width in range(len(WIDTHS)):
            out = model.responses(vectors, ids, width)
            top = np.maximum.reduceat(out, starts[:-1])
            place, column = np.nonzero(out == top[text_of])
            where = np.zeros(top.shape, np.int64)
            where[text_of[place], column] = place
            best.append(np.maximum(top, 0))
            places.append(where)
            logits += best[-1] @ model.weights[width]
        error = (1 / (1 + np.exp(-np.clip(logits, -40, 40))) - target[texts_now]) / len(spans)

        into_vectors = np.zeros_like(vectors)
        steps: list[tuple] = []
        for width in range(len(WIDTHS)):
            back = error[:, None] * model.weights[width] * (best[width] > 0)
            into = np.zeros_like(model.filters[width])
            for step in range(WIDTHS[width]):
                seen = ids[np.minimum(places[width] + step, len(ids) - 1)]
                into[step] = np.einsum("tf,tfd->df", back, vectors[seen])
                np.add.at(into_vectors, seen, back[:, :, None] * model.filters[width][step].T)
            steps.append((width, into, error @ best[width], back.sum(0)))
        for width, into, into_weights, into_biases in steps:
            squares[width] = squares[width] + into**2
            model.filters[width] -= RATE * into / np.sqrt(squares[width])
            for name, change in (("weights", into_weights), ("biases", into_biases)):
                key = (name, width)
                squares[key] = squares.get(key, 1e-6) + change**2
                getattr(model, name)[width] -= RATE * change / np.sqrt(squares[key])
        squares["bias"] += float(error.sum()) ** 2
        model.bias -= RATE * float(error.sum()) / np.sqrt(squares["bias"])
        moved = np.flatnonzero(into_vectors[:-1].any(1))
        times = counts[moved]
        flat = features[np.arange(times.sum()) - np.repeat(np.cumsum(times) - times - feature_starts[own[moved]], times)]
        share = np.repeat(into_vectors[moved] / times[:, None], times, axis=0)[learned[flat]]
        touched, group = np.unique(flat[learned[flat]], return_inverse=True)
        change = np.zeros((len(touched), DIMENSIONS), np.float32)
        np.add.at(change, group, share)
        squares["embeddings"][touched] += (change**2).mean(1)
        model.embeddings[touched] -= RATE * change / np.sqrt(squares["embeddings"][touched])[:, None]

    test = words_of(pa.array([texts[i] for i in held], pa.string()))
    logits, language, truth = model.logits(test), guessed_languages(test), target[held]
    if 0 < truth.sum() < len(truth):
        model.cuts[-1] = _best_cut(logits, truth)
    for place in range(len(LANGUAGES)):
        own = language == place
        if truth[own].sum() >= 10 and (1 - truth[own]).sum() >= 10:
            model.cuts[place] = _best_cut(logits[own], truth[own])
    return model


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, usable: Column, sizes: dict[int, int]) -> DataFrame:
    """text and label of at most ``sizes`` labelled documents of each class, drawn by a hash of doc_id from the ``usable`` rows.

    If doc_ids repeat, all rows of a drawn doc_id are candidates, and the sample as a whole still isn't larger.
    """
    drawn = None
    for value, size in sizes.items():
        part = labels.where(usable & (F.col(label) == value)).select(F.col("doc_id").alias("drawn_id"), F.col(label).cast("int").alias("label")).orderBy(F.xxhash64("drawn_id"), "drawn_id").limit(size)
        drawn = part if drawn is None else drawn.union(part)
    rows = documents.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).join(F.broadcast(drawn), F.col("doc_id") == F.col("drawn_id"))
    return rows.orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(sum(sizes.values())).select("text", "label")


def held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the part that no label may be learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def toxicity_scores(documents: DataFrame, model: ConvolutionalClassifier) -> DataFrame:
    """doc_id and score (0 to 1) of every document. A null text scores as an empty one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.scores(words_of(batch.column("text"))))], names=["doc_id", "score"])

    schema = T.StructType([T.StructField("doc_id", documents.schema["doc_id"].dataType), T.StructField("score", T.DoubleType())])
    return documents.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, schema)


def toxicity_score(text: Column, model: ConvolutionalClassifier) -> Column:
    """The score of a text column; a row's other columns stay in the JVM."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], names=["text"])
        return pa.array(np.concatenate([np.empty(0), *(model.scores(words_of(part.column("text"))) for part in slices(iter([batch]), "text"))]))

    return scored(text.cast("string"))


def fitted_classifier(documents: DataFrame, labels: DataFrame) -> ConvolutionalClassifier:
    """The classifier, fitted on a bounded sample of ``labels.toxic`` outside the held-out quarter.

    One task trains it, so that neither the sampled texts nor the training take memory of Spark's driver.
    """

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, known = [], []
        for batch in batches:
            texts += batch.column("text").to_pylist()
            known += batch.column("label").to_pylist()
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(train(texts, known))], pa.binary())], names=["model"])

    sample = labelled_sample(documents, labels, "toxic", ~held_out(4, 2), SAMPLE)
    fitted = sample.repartition(1).sortWithinPartitions(F.xxhash64("text"), "text").mapInArrow(fit, "model binary").first()
    return pickle.loads(fitted["model"]) if fitted else train([], [])  # an empty sample may have no task


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's toxicity score, and whether it reaches the threshold."""
    documents = read_table(spark, sf_dir, "documents")
    model = fitted_classifier(documents, read_table(spark, sf_dir, "labels"))
    return toxicity_scores(documents, model).select("doc_id", held_out(4, 2).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
