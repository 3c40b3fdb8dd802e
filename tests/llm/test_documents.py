"""Operators over documents against brute force, on small texts made up for the tests."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from taxilake.llm import curriculum, decontaminate, minhash, quality, secrets, suffixes, tokens, toxicity

SCHEMA = "doc_id long, text string, source string, TEXT2 string, overlap string, secrets string"


def prose(seed, count):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeioubcdst") for _ in range(rng.randint(2, 8))) for _ in range(count))


def corpus():
    """Copies, near copies, shared passages, and odd rows: null and empty texts, repeated rows, null ids."""
    base, passage = prose(1, 200), prose(2, 60)
    rng, rows = random.Random(3), []
    for k in range(30):
        words = base.split()
        for _ in range(k % 9):
            words[rng.randrange(len(words))] = "changed"
        rows.append((k, " ".join(words), "a"))
    rows += [(100 + k, prose(k + 10, 80) + " " + passage + "\n" + prose(k + 50, 20), "b") for k in range(12)]
    rows += [(200, None, None), (201, "", "a"), (202, "one two", "c"), (203, "One  two", "c"), (204, "x" * 200_000, "c"),
             (205, "ab " * 4000, None), (None, base, "a"), (206, "é" * 60 + passage, "b"), (207, " \n\t", "b")]
    return [(i, t, s, "x", "y", "z") for i, t, s in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(3).cache()


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))) if words else frozenset()


def test_near_duplicates_match_all_pairs(spark, docs):
    sets = {i: shingles(t, 5) for i, t, *_ in corpus() if i is not None}
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= 80 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    found = {r.doc_id: r for r in minhash.near_duplicates(docs).collect()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items() if i is not None} == {
        i: (len(sets[i]), component[i], component[i] == i) for i in sets}
    assert found[None].component_id is None and found[None].kept


def test_large_groups_are_compared_in_tiles(spark, docs, monkeypatch):
    whole = sorted(map(str, minhash.near_duplicates(docs).collect()))
    monkeypatch.setattr(minhash, "TILE_ROWS", 4)
    assert sorted(map(str, minhash.near_duplicates(docs).collect())) == whole


def test_repeated_spans_match_all_windows(spark, docs):
    seen, want = set(), {}
    for doc, text in sorted((i, (t or "").encode()) for i, t, *_ in corpus() if i is not None):
        windows = [text[k:k + 50] for k in range(len(text) - 49)]
        covered = bytearray(len(text))
        for k, window in enumerate(windows):
            if window in seen:
                covered[k:k + 50] = b"x" * 50
        seen.update(windows)
        want[doc] = hashlib.sha256(bytes(c for c, gone in zip(text, covered) if not gone)).hexdigest()
    found = {r.doc_id: r for r in suffixes.repeated_spans(docs).collect()}
    assert {i: r.kept_sha256 for i, r in found.items() if i is not None} == want
    assert found[None].spans == []


def test_benchmark_overlap_matches_search(spark, docs, monkeypatch):
    items = [("7", prose(2, 60)), ("8", "One two"), ("9", None), (None, "ab ab ab"), ("10", prose(99, 30)), ("11", "")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for item, text in items:
        words = pattern.findall((text or "").lower())
        for k in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[k:k + 10]), set()).add(item)
    want = {}
    for doc, text, *_ in corpus():
        words = pattern.findall((text or "").lower())
        hit, found = [False] * len(words), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if tuple(words[k:k + size]) in windows:
                    found |= windows[tuple(words[k:k + size])]
                    hit[k:k + size] = [True] * size
        want[doc] = (len(words), sum(hit), sorted(found - {None}))
    for size in (decontaminate.BLOCK_BYTES, 200):
        monkeypatch.setattr(decontaminate, "BLOCK_BYTES", size)
        rows = decontaminate.benchmark_overlap(docs, benchmark).collect()
        assert {r.doc_id: (r.overlap.n_words, r.overlap.n_hit, r.overlap["items"]) for r in rows} == want
    assert all(r.overlap.n_hit == 0 for r in decontaminate.benchmark_overlap(docs, benchmark.limit(0)).collect())


def test_secrets_are_found_and_masked(spark):
    # Credentials made up for the test.
    texts = ["my Password = 'abcdefgh1' and token: short", "AKIA" + "A1" * 8 + " é " + "0123456789abcdef" * 2, None, "",
             "token: api_key: abcd1234", "secret=aaaaaaaaa" * 2, "nothing here"]
    rows = spark.createDataFrame([(k, t, "old") for k, t in enumerate(texts)], "doc_id long, text string, Secrets string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in secrets.secret_spans(rows).collect()}
    assert found == {0: [("assign", 3, 24)], 1: [("access", 0, 20), ("hex", 23, 55)], 2: [], 3: [], 4: [],
                     5: [("assign", 0, 32)], 6: []}
    clean = {r.doc_id: r.text for r in secrets.masked(rows).collect()}
    assert clean[1] == "[secret] é [secret]" and clean[2] is None and clean[6] == "nothing here"


def test_trigram_queries_admit_every_match():
    assert secrets.trigram_query("abcd(e|f)gh?") == [frozenset({"abc", "bcd"})]
    assert secrets.trigram_query("(?i)(Secret|key)x*") == [frozenset({"sec", "ecr", "cre", "ret"}), frozenset({"key"})]
    assert secrets.trigram_query("[0-9]+") == [frozenset()]


def test_mix_meets_targets(spark, docs):
    rows = curriculum.mixed(docs).collect()
    sizes, taken = {}, {}
    source = {i: s for i, _, s, *_ in corpus()}
    for r in rows:
        assert r.taken == sum(c.words for c in r.copies) <= 2 * r.size
        sizes[source[r.doc_id]] = r.source_size, r.target
        taken[source[r.doc_id]] = taken.get(source[r.doc_id], 0) + r.taken
    assert len(rows) == len(corpus())
    assert sum(t for _, t in sizes.values()) == pytest.approx(1.5 * sum(s for s, _ in sizes.values()))
    assert all(abs(taken[s] - t) <= 1 and t <= 2 * size + 1e-6 for s, (size, t) in sizes.items())
    assert sorted(map(str, curriculum.mixed(docs.repartition(5)).collect())) == sorted(map(str, rows))


def test_source_mix_is_in_training_order(spark, docs, tmp_path):
    docs.select("doc_id", "text", "source").write.parquet(f"{tmp_path}/documents.parquet")
    first = [r.copies[0].position if r.copies else 2 for r in curriculum.source_mix(spark, str(tmp_path)).collect()]
    assert len(first) == len(corpus()) and first == sorted(first)


def test_training_order_takes_every_row_by_itself(spark):
    rows = [(k // 3 if k % 2 else None, prose(k, 20), "abc"[k % 3]) for k in range(60)] + [(7, "same text", "a")] * 4
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = curriculum.training_order(docs).collect()
    sizes = {r.source: r.target for r in curriculum.targets(docs.select("source", F.size(F.split("text", " ")).alias("size"))).collect()}
    for source, target in sizes.items():
        assert abs(sum(r.words for r in found if r.source == source) - target) <= 1
    assert any(r.doc_id is None for r in found) and found[0].asDict().keys() == {"doc_id", "text", "source", "position", "words"}


def test_near_copies_go_row_by_row(spark, tmp_path):
    rows = [(1, prose(1, 50)), (2, prose(1, 50)), (2, prose(2, 50)), (3, prose(3, 50)), (4, ""), (5, None), (6, "")]
    twice = spark.createDataFrame([*rows[::-1], *rows, (None, prose(1, 50))], "doc_id long, text string")
    found = corpus_pipeline.without_copies(spark, twice, str(tmp_path)).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, [r for r in rows if r != rows[1]] + [(None, prose(1, 50))]))


def test_training_position_inverts_the_schedule(spark):
    row = spark.range(1).select(curriculum.training_position(F.lit(62.5), F.lit(100.0), F.lit(6.0), F.lit(2.0)).alias("t")).first()
    assert 6 * row.t - 2 * row.t ** 2 == pytest.approx(0.625 * 4)


def test_toxicity_on_held_out_documents(spark):
    rng, rows = random.Random(5), []
    for k in range(600):
        words = prose(k, 40).split()
        if k % 5 == 0:
            words[rng.randrange(40)] = rng.choice(["wretch", "oaf"])
        rows.append((k, " ".join(words), int(k % 5 == 0), int(k % 10 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, rude int, worse int")
    scored = toxicity.toxicity_scores(docs, docs.where("doc_id < 400"), ["rude", "worse"]).where("doc_id >= 400").collect()
    assert sum((r.toxicity.rude >= 0.5) == bool(r.rude) for r in scored) >= 195
    none = toxicity.toxicity_scores(docs, docs.limit(0), ["rude"]).select("toxicity.rude").distinct().collect()
    assert [r.rude for r in none] == [0.5]


def test_quality_separates_noise(spark):
    good = [(k, prose(k, 60)) for k in range(100)]
    poor = [(100 + k, " ".join(w.upper() + "!!" for w in prose(k, 60).split())) for k in range(10)]
    poor += [(110 + k, " ".join(w for w in prose(k, 6).split() for _ in range(12))) for k in range(10)]
    rows = spark.createDataFrame([*good, *poor, (200, None), (201, "")], "doc_id long, text string")
    found = {r.doc_id: r.quality >= 0.5 for r in quality.quality_scores(rows).collect()}
    assert found == {i: i < 100 for i in found}
    assert quality.quality_scores(rows.limit(0)).count() == 0


def test_quality_sample_is_bounded_without_ids(spark, monkeypatch):
    fitted, fit = [], quality.Logistic
    monkeypatch.setattr(quality, "Logistic", lambda *args: fitted.append(len(args[4])) or fit(*args))
    rows = spark.createDataFrame([(None, prose(k, 30)) for k in range(300)], "doc_id long, text string")
    assert quality.quality_scores(rows, sample=40).count() == 300 and 10 < fitted[0] <= 40


def test_token_counts_match_the_tokenizer():
    from tokenizers import Tokenizer, models, pre_tokenizers
    pieces = [("▁", -2.0), ("a", -2.0), ("b", -2.0), ("ab", -4.0), ("▁a", -3.5), ("ba", -3.9), ("aba", -6.0), ("▁ab", -5.5)]
    exact = Tokenizer(models.Unigram([("<unk>", -6.0), *pieces], 0, False))
    exact.pre_tokenizer = pre_tokenizers.Metaspace(replacement="▁", prepend_scheme="always", split=True)
    counter = tokens.TokenCounter(pieces, False)
    rng = random.Random(7)
    texts = ["", " ", "a", " a  b ", *("".join(rng.choice("aabb xé") for _ in range(rng.randint(1, 30))) for _ in range(300))]
    assert [counter.count(t) for t in texts] == [len(exact.encode(t).ids) for t in texts]


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert minhash.near_duplicates(none).count() == 0
    assert suffixes.repeated_spans(none).count() == 0
    assert curriculum.mixed(none).count() == 0
    assert secrets.secret_spans(none).count() == 0


def test_anchors_do_not_depend_on_tiles(monkeypatch):
    data = np.random.default_rng(3).integers(0, 5, 3000).astype(np.uint8)
    ends = np.array([0, 0, 30, 700, 701, 1800, 3000])
    places, hashes = suffixes.anchors(data, ends)
    monkeypatch.setattr(suffixes, "TILE", 64)
    tiled = suffixes.anchors(data, ends)
    assert len(places) and (tiled[0] == places).all() and (tiled[1] == hashes).all()


def test_suffixes_are_sorted_by_their_bytes():
    rows = np.random.default_rng(4).integers(0, 2, (300, 11)).astype(np.uint8)
    order, agree = suffixes.suffix_order(rows)
    texts = [rows[i].tobytes() for i in order]
    assert texts == sorted(texts)
    assert agree.tolist() == [0] + [len(os.path.commonprefix(pair)) for pair in zip(texts, texts[1:])]
