"""Resampling and clustering against plain Python versions on small invented rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from kpiloom.llm import centroid_clustering, importance_resampling


def runs(text) -> list[str]:
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)], len(words)


def expected_draw(documents, target, percent):
    def bucket(run):
        return zlib.crc32(run.encode()) % 10000

    s, t = Counter(), Counter()
    for counts, texts in ((s, [text for _, text in documents]), (t, target)):
        for text in texts:
            counts.update(map(bucket, runs(text)[0]))
    size_s, size_t = sum(s.values()), sum(t.values())
    rows = []
    for doc_id, text in documents:
        found, n = runs(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (size_s + 10000) / ((s[b] + 1) * (size_t + 10000)))) for b in map(bucket, found))
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), n))
    fit = sorted((-score, doc_id) for doc_id, _, _, score, n in rows if n >= 20)
    rank = {doc_id: place for place, (_, doc_id) in enumerate(fit[: percent * len(fit) // 100], 1)}
    return {row[0]: (*row[1:4], rank.get(row[0])) for row in rows}


@pytest.mark.parametrize("percent", [0, 5, 37, 100])
def test_draw_matches_plain_python(spark, percent):
    rng = random.Random(3)
    words = ["stone", "River", "été", "漢字", "x-ray", "a", "B2b", "wind mill", "long" * 300, "😀"]
    documents = [(i, " ".join(rng.choices(words, k=rng.randint(1, 60))) + rng.choice(["", "\n", ".", " \x7f"])) for i in range(150)]
    documents += [(900, None), (901, ""), (902, " .,;"), (903, documents[0][1]), (904, documents[0][1]), (905, "stone river " * 4000)]
    target = [" ".join(rng.choices(words[:4], k=30)) for _ in range(9)] + [None]
    df = spark.createDataFrame([(i, text, "x", 1) for i, text in documents], "doc_id long, text string, score string, rank int").repartition(5)
    found = importance_resampling.resampled(df, spark.createDataFrame([(t,) for t in target], "text string"), percent)
    assert {r["doc_id"]: (r["n_features"], r["weight"], r["score"], r["rank"]) for r in found.collect()} == expected_draw(documents, target, percent)


def test_draw_with_repeated_and_missing_ids(spark):
    text = "stone river garden " * 9
    df = spark.createDataFrame([(i, text) for i in [None, None, 5, 5, 5, 6, 7, 8, 9, 10]], "doc_id long, text string")
    found = importance_resampling.resampled(df, df, 50).collect()
    assert len(found) == 10 and sorted(r["rank"] for r in found if r["rank"]) == [1, 2, 3, 4, 5]
    assert importance_resampling.resampled(df.where("doc_id < 0"), df).isEmpty()


def plain_clusters(vectors, clusters, rounds):
    points = {i: [math.floor(256 * x) for x in v] for i, v in vectors}
    centers = [points[i] for i in sorted(points, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:clusters]]

    def assigned():
        return {i: min((sum((a - b) ** 2 for a, b in zip(p, c, strict=True)), n) for n, c in enumerate(centers)) for i, p in points.items()}

    for _ in range(rounds):
        own = assigned()
        for n in range(len(centers)):
            members = [points[i] for i in own if own[i][1] == n]
            if members:
                centers[n] = [sum(column) // len(members) for column in zip(*members, strict=True)]
    marks = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centers]
    return {i: (n, distance, marks[n]) for i, (distance, n) in assigned().items()}


@pytest.mark.parametrize("spread", [0.01, 1.0, 40_000.0])  # many ties, ordinary, and too large for exact floats
def test_clusters_match_plain_python(spark, spread):
    rng = random.Random(8)
    vectors = [(i, [rng.uniform(-spread, spread) for _ in range(64)]) for i in range(160)]
    vectors += [(200 + i, vectors[i % 3][1]) for i in range(30)]
    broken = [(900, None), (901, []), (902, [0.5] * 63), (903, [None] + [0.5] * 63), (904, [math.nan] + [0.5] * 63), (905, [math.inf] + [0.5] * 63)]
    df = spark.createDataFrame([(i, v, 1) for i, v in vectors + broken], "vec_id long, embedding array<double>, cluster int").repartition(4)
    found = centroid_clustering.clustered(df, clusters=17, rounds=3).collect()
    expected = plain_clusters(vectors, 17, 3)
    assert {r["vec_id"]: (r["cluster"], r["distance"], r["centroid_sha256"]) for r in found} == expected
    assert {r["inertia"] for r in found} == {sum(distance for _, distance, _ in expected.values())}
    for r in found:
        assert r["cluster_inertia"] == sum(d for n, d, _ in expected.values() if n == r["cluster"])


def test_few_and_no_vectors(spark):
    df = spark.createDataFrame([(1, [0.5] * 64), (1, [0.5] * 64), (None, [0.25] * 64)], "vec_id long, embedding array<float>")
    assert [(r["distance"], r["inertia"]) for r in centroid_clustering.clustered(df).collect()] == [(0, 0)] * 3
    assert centroid_clustering.clustered(df.where("vec_id < 0")).isEmpty()
