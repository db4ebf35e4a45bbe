"""The corpus operators against brute force, exact round trips and planted cases, on small invented texts."""

import os
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kpiloom.llm import license_scan, near_duplicates, packing, piece_tokenizer, revisits, rule_ensemble, scaled_sketch, toxicity, url_filter
from kpiloom.llm.divergence_rules import divergence_rules
from kpiloom.sources.tables import read_table

WORDS = "the of and river stone garden winter market silver window paper engine forest ladder copper signal morning harbour".split()


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + ("." if rng.random() < 0.1 else "") for _ in range(n))


def odd_texts() -> list:
    """Null, empty, white space, one word, repeats, other scripts, and a long text."""
    base = prose(1, 200)
    return [None, "", " \n\t", "word", base, base, base.upper(), base + " added words", prose(2, 200), "漢字 é 😀\nline\nline\n", prose(3, 6000), "a b", "A  B"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 7, text, None if i % 4 == 0 else "en", "invented", -1) for i, text in enumerate(odd_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score string, block int")


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.where("doc_id < 0")


def words_in(text) -> list:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_near_duplicates_match_brute_force(spark, no_docs):
    rng, texts = random.Random(4), odd_texts()
    for seed in range(12):  # families of edited copies, some just below the limit
        base = prose(100 + seed, 60).split()
        for edits in range(6):
            copy = list(base)
            for at in rng.sample(range(60), edits):
                copy[at] = f"edit{rng.randint(0, 3)}"
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        words = words_in((text or "").lower())
        sets.append({tuple(words[i : i + 2]) for i in range(max(1, len(words) - 1))} if words else set())
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in near_duplicates.near_duplicates(documents, shingle_words=2).collect()}
    assert {i: r["component_id"] for i, r in found.items()} == dict(enumerate(group))
    assert all(r["n_shingles"] == len(sets[i]) and r["kept"] == (group[i] == i) for i, r in found.items())
    assert near_duplicates.near_duplicates(no_docs).isEmpty()


def test_plans_hold_every_token_once():
    rng = random.Random(9)
    for _ in range(60):
        capacity = rng.choice([7, 16, 64])
        histogram = {rng.randint(1, capacity): rng.randint(1, 40) for _ in range(rng.randint(1, 9))}
        plan, taken = packing.plan_packs(histogram, capacity), set()
        placer = packing.Placer(plan)
        for length, n in histogram.items():
            for rank in range(n):
                pieces = list(placer.pieces(length, rank))
                assert [start for start, *_ in pieces] == [sum(p[1] for p in pieces[:i]) for i in range(len(pieces))]
                cells = [(pack, offset + i) for _, size, pack, offset in pieces for i in range(size)]
                assert len(cells) == length and not taken & set(cells)
                taken |= set(cells)
        assert {pack for pack, _ in taken} == set(range(plan.packs)) and max(at for _, at in taken) < capacity
        assert plan.packs == -(-len(taken) // capacity)


def test_packed_tokens_rebuild_each_document(spark, docs, no_docs):
    reference = Tokenizer.from_file(tokenizer_file(packing.VOCABULARY))
    rows = packing.packed_pieces(docs, tokenizer_file(packing.VOCABULARY), 256).orderBy("doc_id", "start").collect()
    for doc_id, text in docs.select("doc_id", "text").collect():
        own = [r for r in rows if r["doc_id"] == doc_id]
        ids = reference.encode(text or "", add_special_tokens=False).ids + [packing.END]
        assert b"".join(bytes(r["tokens"]) for r in own) == b"".join(i.to_bytes(4, "little") for i in ids)
        assert all(r["doc_tokens"] == len(ids) for r in own)
    cells = sorted((r["sequence_id"], r["offset"], r["length"]) for r in rows)
    assert all(b[1] == (a[1] + a[2] if a[0] == b[0] else 0) for a, b in zip(cells, cells[1:]))
    assert packing.packed_pieces(no_docs, tokenizer_file(packing.VOCABULARY)).isEmpty()


def test_ids_equal_the_librarys_on_random_texts():
    """Invented texts of parts that are easily cut in the wrong place."""
    reference = Tokenizer.from_file(tokenizer_file(packing.VOCABULARY))
    rng, parts = random.Random(12), ["<|endoftext|>", "<|startoftext|>", "<|end", "|>", "\u0130", "\u0130.", "a\u0130,", "Stone", "river's", "don't", ".", ",", "...", " ", "\n", "\t", "é", "漢字", "😀", "12", "|", "x_y", "\u00a0", "ß."]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(4000)]
    found = packing.word_tokenizer(reference.to_str()).encode(pa.array(texts))
    assert [ids.tolist() for ids in found] == [one.ids for one in reference.encode_batch(texts, add_special_tokens=False)]


def test_fingerprints_follow_shared_text(docs, no_docs):
    rows = scaled_sketch.with_next_text(docs).orderBy("doc_id").collect()
    texts = [r["text"] for r in rows]
    assert [r["next_text"] for r in rows] == [texts[-1], *texts[:-1]]
    marks = [r["fingerprint"] for r in scaled_sketch.fingerprints(docs).orderBy("doc_id").collect()]
    assert marks[0] == marks[1] == "" and marks[4] == marks[5] != marks[8]
    for one, other in ((prose(5, 4000), prose(5, 4000)[:3000]), (prose(5, 4000), prose(6, 4000)), (prose(7, 900), prose(7, 900).replace("river", "brook"))):
        runs = [{text[i : i + 16] for i in range(len(text) - 15)} for text in (one, other)]
        exact = len(runs[0] & runs[1]) / min(map(len, runs))
        assert scaled_sketch.containment(scaled_sketch.sketch(one), scaled_sketch.sketch(other)) == pytest.approx(exact, abs=0.1)
    assert scaled_sketch.with_next_text(no_docs).isEmpty()


def test_quality_rules_count_like_brute_force(docs, no_docs):
    found = {r["doc_id"]: r for r in divergence_rules(docs).collect()}
    for doc_id, text in docs.select("doc_id", "text").collect():
        words, covered, lines = words_in(text), set(), [line for line in (text or "").split("\n") if words_in(line)]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        for i, window in enumerate(windows):
            if windows.count(window) > 1 if len(windows) < 1000 else False:
                covered |= {i, i + 1, i + 2}
        row = found[doc_id]
        assert (row["n_words"], row["word_chars"], row["n_dup_lines"]) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)))
        assert row["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text or ""))
        if len(windows) < 1000:
            assert row["n_repeat_words"] == len(covered)
        assert not (row["base_failed"] and row["kept"])
    assert divergence_rules(no_docs).isEmpty()


def test_short_menus_diverge_and_short_prose_does_not(spark):
    common = "the of and to a in is that it for was on are as with be at by this from".split()
    weights = [1 / (place + 1) for place in range(len(common))]

    def text(seed: int, n: int, share: float, between: str) -> str:
        """Made-up words, of which about ``share`` are common ones, the first of them most often."""
        rng = random.Random(seed)
        return between.join(rng.choices(common, weights)[0] if rng.random() < share else "".join(rng.choices("aeionrstlh", k=7)) for _ in range(n))

    sizes = [50, 60, 80, 110, 150, 199]
    long = [text(i, 500, 0.4, " ") for i in range(100)]
    clean = [text(100 + i, sizes[i % 6], 0.4, " ") for i in range(60)]
    menus = [text(200 + i, sizes[i % 6] // 2 + 1, 0.0, " | ") for i in range(12)]  # each bar counts as a word
    rows = [(i, body, "en") for i, body in enumerate(long + clean + menus)]
    found = {r["doc_id"]: r for r in divergence_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert not any(r["base_failed"] for r in found.values())
    assert all(found[i]["kept"] for i in range(160))
    assert not any(found[i]["kept"] for i in range(160, 172))


def test_toxic_words_are_learned_and_empty_texts_scored(spark, docs):
    insults = ["vilecur", "grimlout", "dungpate"]  # made up for the test
    texts, labels = [], []
    for seed in range(500):
        text = prose(seed, 40).split()
        if seed % 4 == 0:
            text[seed % 40] = insults[seed % 3]
        texts.append(" ".join(text))
        labels.append(int(seed % 4 == 0))
    model = toxicity.train(texts, labels)
    tests = spark.createDataFrame([(i, prose(9000 + i, 40) + (" " + insults[i % 3] if i % 2 else "")) for i in range(60)], "doc_id long, text string")
    assert all((r["score"] >= toxicity.THRESHOLD) == bool(r["doc_id"] % 2) for r in toxicity.toxicity_scores(tests, model).collect())
    odd = toxicity.toxicity_scores(docs, model).collect()
    assert len(odd) == docs.count() and all(0 <= r["score"] <= 1 for r in odd)
    assert not toxicity.train(["a", ""], [0, 0]).weights.any()


def test_quality_rules_separate_held_out_documents(spark, docs, no_docs):
    rows = [(i, prose(i, 80) if i % 3 else "spam!! $$$ " * 30 + prose(i, 10), int(i % 3 > 0)) for i in range(400)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    rules = rule_ensemble.fitted_rules(labelled, labelled.select("doc_id", "quality"))
    held = rule_ensemble.quality_scores(labelled, rules).join(labelled, "doc_id").where(toxicity.held_out(3, 1)).collect()
    assert len(held) > 50 and all((r["score"] >= 0.5) == bool(r["quality"]) for r in held)
    assert rule_ensemble.quality_scores(docs, rules).where("score between 0 and 1").count() == docs.count()
    assert rule_ensemble.fitted_rules(no_docs, no_docs.select("doc_id", F.lit(1).alias("quality"))).rules == []


def test_url_filter(spark):
    urls = [None, "", "no scheme", "HTTP://A.Net/x?y#z", "http://www.example.net/en/1", "http://example.com/de/2", "http://sub.x.org/fr/", "http://notnet/", "http://free-casino.test/win", "http://library.test/books"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r["page_id"]: r for r in url_filter.filter_urls(pages, url_filter.fit_url_model(url_filter.bundled_labels(spark))).collect()}
    assert [found[i]["rule"] for i in range(10)] == [None, None, None, "net/", "example.net/en/", "example.com/de/", "org/fr/", None, None, None]
    assert [found[i]["verdict"] for i in (0, 3, 4, 5, 6, 8, 9)] == ["allow", "block", "allow", "block", "allow", "block", "allow"]
    assert (found[3]["host"], found[3]["path"], found[0]["host"], found[2]["path"]) == ("a.net", "/x", "", "")


def test_url_model_judges_names_it_never_saw(spark, sf0001):
    """The judged names are invented here and share no host with the training table, which in turn holds none of the pages' hosts."""
    unwanted = "casino-lounge.test/vip roulette-club.test/en/3 mobile-slots.test/m/9 live-webcams.test/room/2 pharmacy-meds.test/rx/5 loan-payday24.test/now ads-network.test/banner/1 backlinks-shop.test/9 replica-bags.test/sale porn-archive.test/v/3"
    ordinary = "garden-club.test/roses mountain-guide.test/en/routes public-library.test/hours chess-school.test/lessons/3 harbour-museum.test/tickets river-council.test/plans/8 choir.test/season/4 soil-science.test/paper/17 bakery.test/bread orchard.test/visit"
    hosts = {url.split("/")[0] for url in url_filter.UNWANTED + url_filter.ORDINARY}
    assert not hosts & {url.split("/")[0] for url in (unwanted + " " + ordinary).split()}
    names = {".".join(host.split(".")[:-1]) for host in hosts}
    pages = read_table(spark, sf0001, "pages").select(F.regexp_extract("url", "://([^/?#]*)", 1).alias("host")).distinct()
    assert not names & {".".join(row["host"].lower().split(".")[:-1]) for row in pages.collect()}
    model = url_filter.fit_url_model(url_filter.bundled_labels(spark))

    def blocked(urls: str) -> int:
        rows = spark.createDataFrame([(i, f"http://{url}") for i, url in enumerate(urls.split())], "page_id long, url string")
        return url_filter.filter_urls(rows, model).where("verdict = 'block'").count()

    assert blocked(unwanted) >= 8 and blocked(ordinary) <= 1


def test_licenses_are_found_at_any_offset(spark, docs, no_docs):
    rows = [(i, f"{prose(i, i)}\n{text}.\n{prose(i + 50, 30)}", name) for i, (name, text) in enumerate(license_scan.TEMPLATES * 3)]
    planted = spark.createDataFrame(rows, "doc_id long, text string, name string")
    templates = license_scan.templates_table(spark)
    found = {(r["doc_id"], r["license"]) for r in license_scan.scan_licenses(planted, templates).collect()}
    assert {(i, name) for i, _, name in rows} <= found
    assert license_scan.scan_licenses(docs, templates).isEmpty() and license_scan.scan_licenses(no_docs, templates).isEmpty()


def test_edited_licenses_are_found_at_every_offset(spark):
    edits = [("a copy of this software", "a copy of this program"), ("Source Code Form", "Source Text Form"), ("work is licensed under the GNU", "work was licensed under the GNU")]
    notices = [(name, text.replace(old, new)) for old, new in edits for name, text in license_scan.TEMPLATES if old in text]
    assert len(notices) == len(edits)
    rows = [(i, f"{prose(i, i // 3)} {notices[i % 3][1]} {prose(i + 50, 30)}", notices[i % 3][0]) for i in range(72)]
    planted = spark.createDataFrame(rows, "doc_id long, text string, name string")
    found = license_scan.scan_licenses(planted, license_scan.templates_table(spark)).collect()
    assert {(r["doc_id"], r["license"]) for r in found} == {(i, name) for i, _, name in rows}
    assert all(abs(r["first_word"] - r["doc_id"] // 3) <= 3 for r in found)


def test_like_licenses_are_told_apart_by_place(spark):
    texts = dict(reversed(license_scan.TEMPLATES))
    terms = "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"
    lesser = terms.replace("General", "Lesser General")
    cases = [({"LGPL"}, lesser), ({"GPL-3.0"}, terms), ({"GPL-3.0", "LGPL"}, f"{terms} {lesser}"), ({"GPL-3.0", "LGPL"}, f"{lesser} {prose(1, 400)} {terms}"), ({"ISC"}, texts["ISC"]), ({"CC-BY-SA-4.0"}, texts["CC-BY-SA-4.0"])]
    rows = [(i, f"{prose(i, i // 6 * 7 + 300 * (i % 2))} {cases[i % 6][1]} {prose(i + 50, 30)}") for i in range(36)]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), license_scan.templates_table(spark)).collect()
    assert {(r["doc_id"], r["license"]) for r in found} == {(i, name) for i, _ in rows for name in cases[i % 6][0]}


def test_pieces_round_trip(docs, no_docs):
    model = tokenizer_file(piece_tokenizer.MODEL)
    back = {r["doc_id"]: r["text"] for r in piece_tokenizer.decoded(piece_tokenizer.encoded(docs, model), model).collect()}
    assert back == {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    assert piece_tokenizer.encoded(no_docs, model).isEmpty()


def test_document_pieces_decode_to_their_document(spark, sf0001):
    texts = {r["doc_id"]: r["text"] or "" for r in read_table(spark, sf0001, "documents").collect()}
    rows = piece_tokenizer.document_pieces(spark, sf0001).collect()
    assert len(rows) == len(texts) and {r["doc_id"]: r["text"] for r in rows} == texts
    assert all(r["n_pieces"] == len(r["ids"]) for r in rows)


def test_best_pieces_beat_every_other_segmentation():
    with open(tokenizer_file(piece_tokenizer.MODEL), "rb") as file:
        tokenizer = piece_tokenizer.PieceTokenizer(file.read())
    pieces = {piece: (score, i) for piece, (_, score, i) in tokenizer.automaton.items()}

    def best(word: str) -> float:
        scores = [0.0]
        for end in range(1, len(word) + 1):
            ways = [scores[start] + pieces[word[start:end]][0] for start in range(end) if word[start:end] in pieces]
            scores.append(max([*ways, scores[end - 1] + tokenizer.unknown]))
        return scores[-1]

    by_id = {i: score for score, i in pieces.values()}
    for word in ("▁harbour", "▁unbelievably", "▁aaaa", "▁x1y2", "▁Straße"):
        assert sum(by_id[i] for i in tokenizer._best(word)) == pytest.approx(best(word))


def test_revisits_resolve_to_the_latest_earlier_response(spark):
    def row(i, url, at, kind, headers, body=None):
        return (i, url, at, kind, 200 if kind == "response" else 304, headers, body)

    records = spark.createDataFrame(
        [
            row(1, "http://a.test/x/", "2024-01-01 00:00:00", "response", 'ETag: "1"\r\nContent-Length: 3\r\nAge: 1', "old"),
            row(2, "https://www.A.test/x#top", "2024-01-03 10:00:00", "response", 'ETag: "2"\r\nContent-Length: 3\r\nAge: 1', "new"),
            row(3, "http://a.test/x", "2024-01-03 10:00:01", "revisit", 'etag: W/"2"\r\nContent-Length: 0\r\nAge: 9'),
            row(4, "http://a.test/x", "2024-01-02 00:00:00", "revisit", 'ETag: "2"'),
            row(5, "http://a.test/x", "2024-01-01 00:00:00", "revisit", 'ETag: "1"'),
            row(6, "http://a.test/x", "2024-02-01 00:00:00", "revisit", None),
            row(7, None, "2024-02-01 00:00:00", "revisit", 'ETag: "1"'),
        ],
        "record_id long, url string, captured_at string, kind string, status int, headers string, body string",
    ).withColumn("captured_at", F.to_timestamp("captured_at"))
    found = {r["record_id"]: r for r in revisits.resolve_revisits(records).collect()}
    assert {i: (r["outcome"], r["response_id"]) for i, r in found.items()} == {3: ("resolved", 2), 4: ("changed", 1), 5: ("missing", None), 6: ("unverified", 2), 7: ("missing", None)}
    assert found[3]["body"] == "new" and found[3]["headers"] == {"etag": 'W/"2"', "content-length": "3", "age": "9"} and found[4]["body"] is None


