"""The fragment join against brute force over all pairs of small invented texts."""

import random
import re
from pathlib import Path

import pytest

from kpiloom.llm.fragment_join import similar_documents
from kpiloom.sources.storage import work_root

WORDS = [f"w{i}" for i in range(400)]


def shingles(text, size) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def expected_groups(texts, size, percent) -> list[int]:
    sets, group = [shingles(text, size) for text in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def families(seed: int) -> list:
    """Unlike texts that share a passage, families of edited copies around the limit, and odd texts."""
    rng, texts = random.Random(seed), [None, "", " \n", "one", "ONE", "a b c d", "a b  c d", "a b c d e"]
    passage = " ".join(rng.choices(WORDS, k=40))
    texts += [" ".join(rng.choices(WORDS, k=rng.randint(5, 60))) + " " + passage for _ in range(25)]
    for _ in range(10):
        base = rng.choices(WORDS, k=rng.randint(20, 120))
        for edits in [0, 0, 1, 1, 2, 2, 3, 4]:
            copy = list(base)
            for at in rng.sample(range(len(base)), edits):
                copy[at] = rng.choice(WORDS)
            texts.append(" ".join(copy[: len(copy) - rng.choice([0, 0, 3])]))
    return texts


@pytest.mark.parametrize(("size", "percent", "seed"), [(5, 80, 1), (2, 60, 2), (1, 90, 3)])
def test_groups_match_brute_force(spark, size, percent, seed):
    texts = families(seed)
    documents = spark.createDataFrame([(i, text, "x", 0) for i, text in enumerate(texts)], "doc_id long, text string, id string, size int").repartition(6)
    found = {r["doc_id"]: r for r in similar_documents(documents, size, percent).collect()}
    assert {i: r["component_id"] for i, r in found.items()} == dict(enumerate(expected_groups(texts, size, percent)))
    assert all(r["n_shingles"] == len(shingles(texts[i], size)) for i, r in found.items())


def test_repeated_and_missing_ids(spark):
    a, b = " ".join(WORDS[:30]), " ".join(WORDS[50:80])
    documents = spark.createDataFrame([(3, a), (3, b), (None, b), (9, a), (9, "other words")], "doc_id long, text string")
    found = sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in similar_documents(documents).collect())
    assert found == [(0, 0), (3, 0), (3, 3), (9, 3), (9, 9)]
    assert similar_documents(documents.where("doc_id < 0")).isEmpty()


def test_unlike_texts_leave_little_on_disk(spark):
    texts = [" ".join(f"w{i}-{j}" for j in range(500)) for i in range(400)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(2)
    stored = Path(work_root(spark).removeprefix("file:"), "kpiloom", "fragment-join")
    before = set(stored.rglob("*.parquet"))
    assert similar_documents(documents).where("component_id = doc_id").count() == len(texts)
    # No set needs more than three tenths of its shingles, of eight bytes each, and those only once.
    written = sum(file.stat().st_size for file in set(stored.rglob("*.parquet")) - before)
    assert 0 < written < 1.5 * 8 * 0.3 * sum(len(shingles(text, 5)) for text in texts)
