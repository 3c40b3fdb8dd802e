"""Phrases, packing and search against brute force, on small tables made up for the tests."""

import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from taxilake.llm import packing, phrases, search

WORDS = "the a of sea wind stone river day night long é".split()


def texts(count, seed=1):
    """Short texts of few words with marks, odd spaces and repeats, and odd rows."""
    rng = random.Random(seed)
    made = ["".join(rng.choice(WORDS).title() + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n"]) for _ in range(rng.randint(1, 60)))
            for _ in range(count)]
    return [*made, *made[:5], None, "", " \n", "?!", "x" * 50_000, "sea wind " * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    langs = ["en", None, "und", "fr"]
    rows = [(k if k % 11 else None, text, langs[k % 4], "x") for k, text in enumerate(texts(150))]
    return spark.createDataFrame([*rows, rows[3]], "doc_id long, text string, lang string, TEXT2 string").repartition(3).cache()


def expected_phrases(rows, longest, least, top):
    counts, total = defaultdict(Counter), Counter()
    for row in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), row.text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[row.lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts[row.lang or "und"].update(tuple(words[k:k + size]) for k in range(len(words) - size + 1))
    want = []
    for lang, f in counts.items():
        n, scored = total[lang], []
        frequent = {p: a for p, a in f.items() if a >= least}
        inside = Counter()
        for p, a in frequent.items():
            for size in range(2, len(p)):
                for k in range(len(p) - size + 1):
                    inside[p[k:k + size]] = max(inside[p[k:k + size]], a)
        for p, a in frequent.items():
            if len(p) > 1 and inside[p] < a:
                score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1):
            want.append((lang, rank, p.decode(), -a, l, r, n, -score))
    return sorted(want)


def test_phrases_match_counting_all(docs):
    want = expected_phrases(docs.collect(), 5, 8, 40)
    assert len(want) > 60 and {len(w[2].split()) for w in want} >= {2, 3}
    assert sorted(map(tuple, phrases.collocations(docs, 5, 8, 40).collect())) == want


def test_phrases_that_share_a_fingerprint_are_told_apart(docs, monkeypatch):
    mix, few = phrases.mix, np.uint64(63)
    monkeypatch.setattr(phrases, "mix", lambda x: mix(x) & few)
    assert sorted(map(tuple, phrases.collocations(docs, 4, 8, 40).collect())) == expected_phrases(docs.collect(), 4, 8, 40)


def test_scores_are_exact_beyond_64_bits(spark):
    a, n = 3_000_000_000_001, 90_000_000_000_007
    rows = [("en", "x", a + 5), ("en", "y", a + 9), ("en", "x y", a)]
    found = phrases.scored(spark.createDataFrame(rows, "lang string, phrase string, n long"),
                           spark.createDataFrame([("en", n)], "lang string, n long")).first()
    assert found.score == 1000 * a * n // ((a + 5) * (a + 9))


def test_sequences_hold_every_token_once(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    exact, want = Tokenizer.from_file(path), Counter()
    for row in docs.collect():
        ids = [*exact.encode(row.text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), 64)):
            part = np.array(ids[start:start + 64], "<u4")
            want[row.doc_id, piece, start, len(part), zlib.crc32(part.tobytes())] += 1
    found, sequences = packing.packed(docs, path, 64).collect(), defaultdict(list)
    assert Counter(tuple(r)[:5] for r in found) == want
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64
    assert len(sequences) <= 1.01 * sum(r.length for r in found) / 64 + 1


def test_word_tokens_are_those_of_the_text():
    import pyarrow as pa
    exact, rng = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), random.Random(4)
    odd = ["a", "B", "'s", "don't", " ", "\t", " ", "é", "́", "Σ", "İ", "12", "—", "<|endoftext|>", "<|ENDOFTEXT|>", ".", "!", "\n", " ", "漢", "\x00"]
    lines = ["".join(rng.choice(odd) for _ in range(rng.randint(0, 12))) for _ in range(500)]
    ids, counts = packing.WordTokens(exact).of_texts(pa.array(lines))
    want = [exact.encode(line, add_special_tokens=False).ids for line in lines]
    assert counts.tolist() == list(map(len, want)) and ids.tolist() == sum(want, [])


def test_fill_leaves_little_room():
    rng = np.random.default_rng(2)
    lengths = np.sort(rng.integers(1, 101, 3000))[::-1]
    sequence, offset = packing.fill(lengths, 100)
    filled = np.bincount(sequence, lengths)
    assert filled.max() <= 100 and (filled > 0).sum() <= 1.01 * lengths.sum() / 100 + 1


def expected_search(documents, queries, top):
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

    def terms(text):
        return term.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    bags = [(row.doc_id, Counter(terms(row.text))) for row in documents]
    count, total = sum(bool(bag) for _, bag in bags), sum(sum(bag.values()) for _, bag in bags)
    df = Counter(word for _, bag in bags for word in bag)
    want = []
    for query, text in queries:
        hits = []
        for doc, bag in bags:
            size, score = sum(bag.values()), 0
            for word in terms(text):
                if word in bag:
                    weight = math.floor(1000 * math.log((2 * count + 2) / (2 * df[word] + 1)))
                    score += weight * (1_000_000_000 * bag[word] // (1000 * bag[word] + 8 * (25 + 75 * size * count // total)))
            if score > 0:
                hits.append((-score, doc is None, doc or 0, doc))
        want += [(query, rank, hit[3], -hit[0]) for rank, hit in enumerate(sorted(hits)[:top], 1)]
    return Counter(want)


@pytest.mark.parametrize("group", [256, 2])
def test_search_matches_scoring_all(spark, docs, monkeypatch, group):
    monkeypatch.setattr(search, "GROUP_ROWS", group)
    queries = [(k, text) for k, text in enumerate([*texts(12, 2)[:12], "river river sea", "nowhere", None, "x" * 50_000, "wind"])]
    table = spark.createDataFrame(queries, "row_key__ long, text string")
    found = Counter(map(tuple, search.search(docs, table, 7).collect()))
    assert found == expected_search(docs.collect(), queries, 7) and len(found) > 80


def test_empty_tables(spark, docs):
    none, path = docs.limit(0), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    queries = spark.createDataFrame([(1, "sea")], "row_key__ long, text string")
    assert phrases.collocations(none).count() == packing.packed(none, path).count() == 0
    assert search.search(none, queries).count() == search.search(docs, queries.limit(0)).count() == 0
