"""Document operators against brute force, on small rows with odd ones among them."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from graphloom.llm import exact_dedup, fuse_filter, mixing, near_dedup, piece_bpe, resampling, sharding, toxicity

SCHEMA = "doc_id long, text string, source string, key string, row string, bands int"


@pytest.fixture(scope="module")
def rows():
    """Invented texts: edited copies, equal ones, null, empty, blank, short, long and repeated rows."""
    r = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    out, base = [], r.choices(words, k=60)
    for i in range(40):
        text = base.copy()
        for _ in range(i % 5):
            text[r.randrange(60)] = r.choice(words)
        out.append((i, " ".join(text)))
    out += [(100 + i, " ".join(r.choices(words, k=30))) for i in range(20)]
    out += [(200, None), (201, ""), (202, " \n"), (203, "one two"), (204, "One  TWO"), (205, "É x"), (206, "é x")]
    out += [(300, "long " * 30_000), (301, "again and again it comes"), (301, "again and again it comes"), (None, "again and again it comes")]
    return [(i, t, ("a", "b", None)[k % 3], "clash", "clash", 1) for k, (i, t) in enumerate(out)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text):
    w = (text or "").encode().lower().split()
    return {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()


def test_near_duplicates_equal_brute_force(docs, rows, empty):
    sets = [shingles(r[1]) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    low = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    want = sorted((str(r[0]), len(s), low[g]) for r, s, g in zip(rows, sets, group))
    got = near_dedup.near_duplicates(docs).collect()
    assert sorted((str(r.doc_id), r.n_shingles, r.component_id) for r in got) == want
    assert near_dedup.near_duplicates(empty).count() == 0
    kept = near_dedup.without_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == sum(g == i for i, g in enumerate(group))


def test_unrelated_texts_under_one_id_all_stay(spark):
    r = random.Random(6)
    texts = [" ".join(r.choices([f"w{i}" for i in range(400)], k=40)) for _ in range(9)]
    rows = [*((None, t) for t in texts[:4]), *((7, t) for t in texts[4:8]), (8, texts[8]), (7, texts[8] + " end"), (None, texts[0] + " end")]
    rows += [(None, None), (None, ""), (7, "")]
    kept = near_dedup.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    words = [(x.doc_id, x.text.removesuffix(" end")) for x in kept if x.text]
    assert sorted(words, key=str) == sorted([*((None, t) for t in texts[:4]), *((7, t) for t in texts[4:])], key=str)
    assert len(kept) == len(words) + 3


def test_exact_duplicates_keep_the_largest_id(docs, rows, empty):
    texts = {}
    for i, t, *_ in rows:
        texts.setdefault((t or "").encode().lower(), []).append(-1 if i is None else i)
    want = sorted((i, max(g), len(g), hashlib.sha256(t).hexdigest()) for t, g in texts.items() for i in g)
    got = exact_dedup.exact_duplicates(docs).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
    assert exact_dedup.exact_duplicates(empty).count() == 0
    assert exact_dedup.without_copies(docs).count() == len(texts)


def test_fuse_filters_hold_every_key_and_few_others():
    random_keys = np.random.default_rng(1).integers(0, 2**63, 50_000, dtype=np.uint64)
    for n in (1, 2, 10, 3000, 20_000):
        built = fuse_filter.build(random_keys[:n])
        assert fuse_filter.contains(random_keys[:n], *built).all()
        assert fuse_filter.contains(random_keys[25_000:], *built).mean() < 0.01
        assert n < 1000 or len(built[2]) < 1.5 * n


def test_shards_are_even_and_keep_equal_texts_together(docs, rows, empty):
    got = sharding.shard_documents(docs.where("doc_id != 300"), 4).collect()
    loads = [sum(r["size"] for r in got if r.shard == s) for s in range(4)]
    assert len(got) == len(rows) - 2 and max(loads) - min(loads) < 1500
    homes = {}
    for r in got:
        homes.setdefault(r.text_crc32, set()).add(r.shard)
    assert all(len(h) == 1 for h in homes.values())
    for s in range(4):
        slots = sorted(r.slot for r in got if r.shard == s)
        assert slots == list(range(len(slots)))
    assert sharding.schedule([(5, "a"), (4, "b"), (3, "c"), (3, "d")], 2) == {"a": 0, "b": 1, "c": 1, "d": 0}


def test_mix_meets_its_targets(docs, rows, empty):
    got = mixing.fair_queue(docs.where("doc_id < 200")).collect()
    assert got and sum({r.source: r.target for r in got}.values()) == pytest.approx(1.5 * sum(r["size"] for r in got))
    for source in ("a", "b", None):
        mine = [r for r in got if r.source == source]
        assert mine[0].target <= 2 * mine[0].source_size
        assert abs(sum(r["size"] * r.turns for r in mine) - mine[0].target) <= 60
    assert got and sorted(map(str, got)) == sorted(map(str, mixing.fair_queue(docs.where("doc_id < 200")).collect()))
    every = mixing.fair_queue(docs).collect()
    assert len(every) == len(rows)
    assert sum(r["size"] for r in every) == sum(len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for _, t, *_ in rows)
    assert mixing.mixed(docs).count() == sum(r.turns for r in every)
    assert mixing.fair_queue(empty).count() == mixing.mixed(empty).count() == 0


def test_mix_equals_a_queue_played_by_hand(docs, rows):
    """Targets by sharing out the excess step by step, and turns by walking all of them in order of time."""
    got = mixing.fair_queue(docs).collect()
    sizes = {}
    for r in got:
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s or "")), (3, 1, 2)))
    budget, targets, open_ones = 1.5 * sum(sizes.values()), {}, dict(weights)
    while open_ones:
        left = budget - sum(targets.values())
        share = {s: left * w / sum(open_ones.values()) for s, w in open_ones.items()}
        full = [s for s in open_ones if share[s] > 2 * sizes[s]]
        targets |= {s: 2 * sizes[s] for s in full} if full else share
        open_ones = {s: w for s, w in open_ones.items() if full and s not in full}
    assert {r.source: r.target for r in got} == pytest.approx(targets)
    turns = sorted((r.first_time + k * r.source_size / r.target, r["size"], i) for i, r in enumerate(got) for k in (0, 1))
    used, taken = 0, [0] * len(got)
    for time, size, i in turns:
        used += size
        if used > budget:
            break
        taken[i] += 1
    at_end = {i for t, _, i in turns if abs(t - time) < 1e-9}
    assert all(r.turns == n for i, (r, n) in enumerate(zip(got, taken)) if i not in at_end)


def test_importance_is_the_ratio_of_both_models(spark):
    r = random.Random(7)
    texts = [" ".join(r.choices(["red", "sea", "oak", "tin", "fog"], k=k)) for k in (1, 2, 9, 40, 900)]
    counts = []
    for chosen in (texts[:3], texts):
        words, pairs = Counter(), Counter()
        for t in chosen:
            w = t.split()
            words.update(w)
            pairs.update("same" if a == b else (a, b) for a, b in zip(w, w[1:]))
        counts.append([(c, c.total() + resampling.CELLS) for c in (words, pairs)])

    def by_hand(text):
        w = text.split()
        grams = [(0, g) for g in w] + [(1, "same" if a == b else (a, b)) for a, b in zip(w, w[1:])]
        (good, every) = counts
        return sum(math.log((good[k][0][g] + 1) / good[k][1]) - math.log((every[k][0][g] + 1) / every[k][1]) for k, g in grams)

    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    drawn = resampling.resample(table, table.where("doc_id < 3"), 1.0).collect()
    assert {x.doc_id: x.importance for x in drawn} == pytest.approx({i: by_hand(t) for i, t in enumerate(texts)})


def test_tokens_equal_the_library(docs, rows, empty):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    r = random.Random(2)
    parts = ["a", "the", "ing", " ", "  ", "\n", "é", "▁", "12", "(", ").", "\x00", "🙂", "日本", "<s>", "²."]
    encoder = piece_bpe.PieceEncoder(open(model, "rb").read())
    for text in ["", " ", *("".join(r.choices(parts, k=r.randint(1, 40))) for _ in range(1500))]:
        ids = library.encode(text)
        assert encoder.round_trip(text) == (",".join(map(str, ids)), len(ids), library.decode(ids))
        assert encoder.decode(ids) == library.decode(ids)
    got = piece_bpe.encode_documents(docs, model).collect()
    want = [library.encode(t or "") for _, t, *_ in rows]
    assert [(x.n_tokens, x.ids) for x in got] == [(len(w), ",".join(map(str, w))) for w in want]
    assert piece_bpe.encode_documents(empty, model).count() == 0


def test_lexicon_learns_insults_and_spares_exceptions(spark, empty):
    r = random.Random(3)
    plain = [f"{a}{b}" for a in "ba ce di fo gu".split() for b in "lar men tos vip".split()]
    texts, labels = [], []
    for i in range(600):  # invented texts in which one made-up insult marks the toxic ones
        words, toxic = r.choices(plain, k=40), i % 4 == 0
        if toxic:
            words[r.randrange(40)] = words[r.randrange(40)] = r.choice(["blorgen", "bl0rgish", "blоrg"])
        texts.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame([*texts, (None, None)], "doc_id long, text string")
    labels = spark.createDataFrame([*labels, (None, 1), (9999, None)], "doc_id long, toxic int")
    lexicon = toxicity.learn_lexicon(docs, labels.where("doc_id < 400"))
    scored = toxicity.toxicity(docs, lexicon).collect()
    wrong = [x for x in scored if x.doc_id is not None and (x.toxicity_score >= 0.7) != (x.doc_id % 4 == 0)]
    assert len(scored) == 601 and len(wrong) < 12
    spared = toxicity.Lexicon({" trash ": 5.0})
    found = spared.automaton()
    assert spared.features("the trash can", found) == (0.0, 0.0) and spared.features("you trash", found)[0] > 0
    assert toxicity.learn_lexicon(empty, labels).weights == {}


def test_resampling_prefers_what_reads_like_the_target(spark, docs, rows, empty):
    r = random.Random(4)
    good, junk = [f"g{i}" for i in range(50)], [f"j{i}" for i in range(50)]
    texts = [(i, " ".join(r.choices(junk if i % 5 == 0 else good, k=40))) for i in range(500)]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    drawn = resampling.resample(table, table.where("doc_id < 100 and doc_id % 5 != 0"), 0.8).collect()
    assert len(drawn) == 400 and sum(x.doc_id % 5 == 0 for x in drawn) < 5
    assert resampling.resample(docs, empty, 0.5).count() == round(0.5 * len(rows))
    assert resampling.resample(empty, empty, 0.5).count() == 0
    assert all(math.isfinite(x.draw) for x in drawn)
