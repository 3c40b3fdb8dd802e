"""The queries over whole tables of the sample data, against brute force and by their columns."""

import hashlib
import re

import pytest

import corpus_pipeline
from taxilake.llm import (curriculum, decontaminate, embeddings, html, minhash, packing, phrases, quality, search, secrets, suffixes,
                          tokens, toxicity)

COLUMNS = {
    minhash.near_duplicate_documents: {"doc_id": "bigint", "n_shingles": "bigint", "component_id": "bigint", "kept": "boolean"},
    html.page_texts: {"page_id": "bigint", "url": "string", "text": "string", "n_chars": "bigint"},
    toxicity.toxic_documents: {"doc_id": "bigint", "toxic": "boolean"},
    curriculum.source_mix: {"doc_id": "bigint", "size": "bigint", "source_size": "bigint", "target": "double", "taken": "bigint"},
    tokens.document_tokens: {"doc_id": "bigint", "n_tokens": "bigint"},
    embeddings.near_duplicate_vectors: {"vec_id": "bigint", "n_links": "bigint", "component_id": "bigint", "kept": "boolean"},
    quality.good_documents: {"doc_id": "bigint", "quality": "double", "kept": "boolean"},
    secrets.document_secrets: {"doc_id": "bigint", "n_assign": "bigint", "n_access": "bigint", "n_hex": "bigint",
                               "base_sha256": "string", "spans": "string"},
    decontaminate.contaminated_documents: {"doc_id": "bigint", "n_words": "bigint", "n_hit": "bigint", "n_items": "bigint",
                                           "items_sha256": "string", "contaminated": "boolean"},
    suffixes.documents_without_repeats: {"doc_id": "bigint", "n_bytes": "bigint", "n_removed": "bigint", "n_spans": "bigint",
                                         "kept_sha256": "string"},
    phrases.document_phrases: {"lang": "string", "rank": "bigint", "phrase": "string", "a": "bigint", "l": "bigint", "r": "bigint",
                               "n": "bigint", "score": "bigint"},
    packing.packed_documents: {"doc_id": "bigint", "piece": "int", "start": "bigint", "length": "bigint", "ids_crc32": "bigint",
                               "sequence_id": "bigint", "offset": "bigint"},
    search.benchmark_search: {"item_id": "bigint", "rank": "int", "doc_id": "bigint", "score": "bigint"},
}


@pytest.mark.parametrize("query", COLUMNS, ids=lambda query: query.__name__)
def test_columns_and_odd_rows(spark, odd, query):
    found = query(spark, odd)
    kinds = dict(found.dtypes)
    assert {name: kinds.get(name) for name in COLUMNS[query]} == COLUMNS[query] and found.count() > 0


@pytest.fixture(scope="module")
def texts(spark, sf0001):
    return texts_of(spark, sf0001)


def texts_of(spark, root):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{root}/documents.parquet").collect()}


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def test_near_duplicates(spark, sf0001, texts):
    sets = {}
    for doc, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets[doc] = {tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    least = {doc: doc for doc in sets}
    for _ in sets:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    found = minhash.near_duplicate_documents(spark, sf0001).select("doc_id", "n_shingles", "component_id", "kept").collect()
    assert links and sorted(map(tuple, found)) == [(doc, len(sets[doc]), least[doc], least[doc] == doc) for doc in sorted(sets)]


def test_secrets(spark, sf001):
    rules = [("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
             ("access", "AKIA[A-Z0-9]+", 0, 16), ("hex", "[0-9a-f]+", 0, 32)]
    want = []
    for doc, text in sorted(texts_of(spark, sf001).items()):
        spans = sorted((m.start(), number, m.end(), kind) for number, (kind, pattern, group, size) in enumerate(rules)
                       for m in re.finditer(pattern, text) if len(m[group]) >= size)
        counts = [sum(span[3] == kind for span in spans) for kind, *_ in rules]
        want.append((doc, *counts, sha(",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans))))
    found = secrets.document_secrets(spark, sf001).select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256").collect()
    assert sorted(map(tuple, found)) == want and any(sum(row[1:4]) for row in want)


def test_benchmark_overlap(spark, sf0001, texts):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))
    windows = {}
    for item in spark.read.parquet(f"{sf0001}/benchmark.parquet").collect():
        said = words(item.text)
        for k in range(max(1, len(said) - 9) if said else 0):
            windows.setdefault(tuple(said[k:k + 10]), set()).add(str(item.item_id))
    want = []
    for doc, text in sorted(texts.items()):
        said, hit, items = words(text), set(), set()
        for size in {len(window) for window in windows}:
            for k in range(len(said) - size + 1):
                if tuple(said[k:k + size]) in windows:
                    items |= windows[tuple(said[k:k + size])]
                    hit.update(range(k, k + size))
        want.append((doc, len(said), len(hit), len(items), sha(",".join(sorted(items))), bool(hit)))
    found = decontaminate.contaminated_documents(spark, sf0001).select(
        "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated").collect()
    assert sorted(map(tuple, found)) == want and any(row[-1] for row in want)


def test_repeated_spans(spark, sf0001, texts):
    seen, want = set(), []
    for doc, text in sorted(texts.items()):
        data = text.encode()
        windows = [data[k:k + 50] for k in range(len(data) - 49)]
        gone = bytearray(len(data) + 1)
        for k, window in enumerate(windows):
            if window in seen:
                gone[k:k + 50] = b"\1" * 50
        seen.update(windows)
        starts = sum(gone[k] and not (k and gone[k - 1]) for k in range(len(data)))
        want.append((doc, len(data), sum(gone), starts, sha(bytes(b for b, g in zip(data, gone) if not g))))
    found = suffixes.documents_without_repeats(spark, sf0001).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256").collect()
    assert sorted(map(tuple, found)) == want


def test_pipeline_runs_over_the_sample(spark, sf0001, texts):
    mixed = corpus_pipeline.run(spark, sf0001).collect()
    assert 0 < len({r.doc_id for r in mixed}) < len(texts) and {r.doc_id for r in mixed} <= set(texts)
    assert not any(re.search("AKIA[A-Z0-9]{12}", r.text or "") for r in mixed)
