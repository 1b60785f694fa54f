"""Word-end BPE, ranked search and target sampling against the library and brute force."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import pytest
from tokenizers import Tokenizer

from graphloom.llm import lexical_search, queries, target_sampling, word_bpe

# Invented texts for these tests.
WORDS = "tree river stone light Ñandú été 42 moon B2B rain wind".split()


def texts(n, seed, longest=60):
    rng = random.Random(seed)
    made = [" ".join(rng.choices(WORDS, [9, 8, 7, 5, 3, 3, 2, 2, 1, 1, 1], k=rng.randint(1, longest))) for _ in range(n)]
    return [t.replace("stone", "stone, ") for t in made]


ODD = [None, "", "  \n\t", "tree", "TREE tree  tree", "!?", "x" * 50_000, "tree " * 30_000, "İstanbul ΟΔΟΣ\u0085ab\x1ccd"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = list(enumerate(texts(300, 1) + ODD))
    rows += [rows[3], rows[3], (None, rows[5][1]), (None, None), (7, "moon rain " * 20)]
    return spark.createDataFrame([(i, t, "a", 1) for i, t in rows], "doc_id long, text string, score string, rank int")


def test_word_bpe_equals_the_library(spark, docs):
    path = queries.tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    # invented text with the tokenizer's own special tokens in it
    more = spark.createDataFrame(
        [(900, "a<|endoftext|>B <|startoftext|>"), (901, "don't I'LL 3,000.5 ...?!"), (902, "漢字かな😀👍🏽 é")],
        "doc_id long, text string",
    )
    every = docs.select("doc_id", "text").union(more)
    got = word_bpe.encode_documents(every, path).collect()
    want = []
    for row in every.collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        want.append((row.doc_id, len(ids), " ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)))
    assert Counter(map(tuple, got)) == Counter(want)


def ranked_by_hand(documents, query, k):
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    lower = {c: c + 32 for c in range(65, 91)}
    held = [(i, Counter(pattern.findall((t or "").translate(lower)))) for i, t in documents]
    full = [(i, c) for i, c in held if c]
    n_docs, n_terms = len(full), sum(sum(c.values()) for _, c in full)
    found = []
    for i, c in full:
        m, score = 50 + (50 * sum(c.values()) * n_docs) // n_terms, 0
        for term in set(pattern.findall((query or "").translate(lower))):
            df = sum(term in other for _, other in full)
            weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
            score += weight * ((10**9 * c[term]) // (1000 * c[term] + 20 * m))
        if score > 0:
            found.append((-score, i is None, i or 0))
    return [(rank, None if missing else i, -s) for rank, (s, missing, i) in enumerate(sorted(found)[:k], 1)]


@pytest.mark.parametrize("small", [False, True])
def test_search_equals_brute_force(spark, docs, monkeypatch, small):
    if small:  # several blocks of queries, and several tiles of documents and terms
        monkeypatch.setattr(lexical_search, "QUERIES_AT_ONCE", 2)
        monkeypatch.setattr(lexical_search, "TILE_DOCS", 7)
        monkeypatch.setattr(lexical_search, "TILE_TERMS", 2)
    asked = [(0, "Tree moon"), (1, "ñandú, B2B été"), (2, None), (3, ""), (None, "wind tree tree"), (5, "unheard"), (6, "stone")]
    items = spark.createDataFrame([(i, t, 0) for i, t in asked + asked[:1]], "item_id long, text string, query int")
    got = lexical_search.search(docs.repartition(5), items, k=9).collect()
    documents = [(r.doc_id, r.text) for r in docs.collect()]
    want = [(i, *row) for i, t in asked for row in ranked_by_hand(documents, t, 9)]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_search_without_rows(spark, docs):
    items = spark.createDataFrame([(1, "tree")], "item_id long, text string")
    assert lexical_search.search(docs.limit(0), items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]


def runs_by_hand(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10_000 for r in runs]


def test_target_sampling_equals_brute_force(spark, docs):
    target = ["moon rain wind", None, "B2B moon. Moon!", ""]
    items = spark.createDataFrame([(t, 1) for t in target], "text string, runs int")
    got = target_sampling.draw(docs, items, percent=20).collect()
    scanned = [(r.doc_id, *runs_by_hand(r.text)) for r in docs.collect()]
    s, t = Counter(b for _, _, runs in scanned for b in runs), Counter(b for x in target for b in runs_by_hand(x)[1])
    all_s, all_t = sum(s.values()) + 10_000, sum(t.values()) + 10_000
    want = []
    for doc_id, n_words, runs in scanned:
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in runs)
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        want.append([doc_id, len(runs), weight, score, None, n_words])
    able = sorted((w for w in want if w[5] >= 20), key=lambda w: (-w[3], w[0] is None, w[0] or 0, w[1], w[2]))
    for rank, row in enumerate(able[: 20 * len(able) // 100], 1):
        row[4] = rank
    assert len(able) > 200
    assert Counter(map(tuple, got)) == Counter(tuple(w[:5]) for w in want)


def test_target_sampling_without_rows(spark, docs):
    items = spark.createDataFrame([("tree",)], "text string")
    assert target_sampling.draw(docs.limit(0), items).count() == 0
    assert target_sampling.draw(docs, items.limit(0)).where("rank is not null").count() > 0


def test_stored_tables(spark, sf01):
    """The named queries answer for every stored document, with the columns that their readers expect."""
    n = spark.read.parquet(os.path.join(sf01, "documents.parquet")).count()
    tokens = queries.document_word_token_digests(spark, sf01)
    assert tokens.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"] and tokens.count() == n
    sample = queries.benchmark_like_sample(spark, sf01)
    assert sample.columns == ["doc_id", "n_features", "weight", "score", "rank"] and sample.count() == n
    found = queries.benchmark_search(spark, sf01)
    assert found.groupBy("item_id").count().agg({"count": "max"}).first()[0] <= 50
