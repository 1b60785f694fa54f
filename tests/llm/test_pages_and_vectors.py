"""Vectors against brute force, pages of known main text, and damaged archives."""

import base64
import datetime
import gzip
import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from graphloom.llm import page_text, vector_dedup, warc
from graphloom.llm.scratch import Scratch


def test_vector_links_equal_brute_force(spark, monkeypatch):
    random = np.random.default_rng(7)
    base = random.standard_normal(16)
    near = base + 0.12 * random.standard_normal((150, 16))
    far = random.standard_normal((100, 16))
    vectors = [*near.tolist(), *far.tolist(), far[0].tolist(), (2 * far[0]).tolist()]
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] * 16]
    rows = [(i, v, 0, 0) for i, v in enumerate([*vectors, *odd])]
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    linked = unit @ unit.T >= 0.9
    group = list(range(len(vectors)))
    for i, j in zip(*np.nonzero(linked), strict=True):
        group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    want = [(i, int(linked[i].sum()) - 1, group[i]) for i in range(len(vectors))]
    want += [(len(vectors) + k, 0, len(vectors) + k) for k in range(len(odd))]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, point int, unit int")
    for tile in (vector_dedup.TILE, 40):
        monkeypatch.setattr(vector_dedup, "TILE", tile)
        got = vector_dedup.near_duplicate_vectors(frame).collect()
        assert sorted((r.vec_id, r.n_links, r.component_id) for r in got) == want
    assert vector_dedup.near_duplicate_vectors(frame.limit(0)).count() == 0


@pytest.mark.parametrize(("rows", "block"), [(11_000, vector_dedup.BLOCK), (2500, 64)])
def test_links_in_a_dense_region_are_found(spark, monkeypatch, rows, block):
    """Most vectors share a direction at cosines below the limit, beside one tight group; partners lie just above it."""
    random = np.random.default_rng(11)

    def around(centre, cosine, rows):
        noise = random.standard_normal((rows, centre.shape[-1]))
        noise -= (noise * centre).sum(axis=1, keepdims=True) * centre
        return cosine * centre + math.sqrt(1 - cosine**2) * noise / np.linalg.norm(noise, axis=1)[:, None]

    common, other = np.eye(128)[:2]
    crowd = around(common, 0.9, rows)
    units = np.concatenate((crowd, around(crowd[:2000], 0.905, 2000), around(other, 0.99, 600), around(random.permutation(common), 0.1, 300)))
    linked = units @ units.T >= 0.9
    group = np.arange(len(units))
    a, b = np.nonzero(linked)
    while (group[a] != group[b]).any():
        np.minimum.at(group, a, group[b])
    want = list(zip(range(len(units)), linked.sum(axis=1) - 1, group, strict=True))
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(units.tolist())], "vec_id long, embedding array<double>")
    monkeypatch.setattr(vector_dedup, "BLOCK", block)
    got = vector_dedup.near_duplicate_vectors(frame).collect()
    wrong = set(want) ^ {(r.vec_id, r.n_links, r.component_id) for r in got}
    assert len(got) == len(want) and len(wrong) <= 8


PAGE = """<html><head><title>T</title><style>p{}</style></head><body>
<header class="masthead"><p>Site of things</p></header><nav><ul><li><a href="/">Home</a></li><li><a href="/b">B</a></li></ul></nav>
<div class="cookie-notice">We use cookies. Accept them.</div>
<main><h1>A &amp; B</h1><p>First  paragraph of the story,<br>with a <a href="x">link</a> inside it. It goes on for a while.
<p>Second paragraph has more to say. It is also long enough.</p><div class="ad">Buy this now!</div>
<p>Third &#8211; the end of the story is here.</p><script>var a = "</p>";</script></main>
<section class="comments"><div class="comment"><p>Nice story, thanks a lot for it. I liked it.</p></div></section>
<aside class="sidebar"><h3>More</h3><ul><li><a href="/c">C</a></li></ul></aside><footer>&copy; 2024 Things</footer></body></html>"""


def test_main_text_is_free_of_its_surroundings(spark):
    rows = [(1, "u", PAGE, "x"), (2, None, None, "x"), (3, "u", "", "x"), (None, "u", "<p", "x")]
    got = page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    assert got[0].text.split("\n") == [
        "A & B",
        "First paragraph of the story, with a link inside it. It goes on for a while.",
        "Second paragraph has more to say. It is also long enough.",
        "Third – the end of the story is here.",
    ]
    assert [r.text for r in got[1:3]] == ["", ""] and len(got) == 4


def test_a_head_may_stay_open():
    model = page_text.trained_model()
    whole = page_text.main_texts([PAGE], model)
    assert page_text.main_texts([PAGE.replace("</head>", "")], model) == whole
    assert page_text.main_texts([PAGE.replace("</head><body>", "")], model) == whole
    assert page_text.join_blocks(page_text.parse("<head><title>T</title>\nPlain text"), [True]) == "Plain text"


def test_formulas_are_text_but_their_annotations_are_not():
    page = "<p>So <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2 in TeX</annotation></math> holds.</p>"
    assert "".join(text for _, _, text in page_text.parse(page).runs) == "So x=2 holds."


def test_main_text_of_held_out_layouts():
    pages = page_text.training_pages(120, seed=12345)
    missing = extra = total = 0
    for page, found in zip(pages, page_text.main_texts(pages, page_text.trained_model()), strict=True):
        parsed = page_text.parse(page)
        page_text._labels(parsed.nodes)
        want = set(page_text.join_blocks(parsed, [n.wanted for n in parsed.nodes]).split("\n"))
        got = set(found.split("\n"))
        missing, extra, total = missing + len(want - got), extra + len(got - want), total + len(want)
    assert missing < 0.02 * total and extra < 0.02 * total


def record(payload: bytes) -> bytes:
    head = f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Payload-Digest: sha1:{warc.payload_digest(payload)}\r\n"
    return head.encode() + f"Content-Length: {len(payload)}\r\n\r\n".encode() + payload + b"\r\n\r\n"


def test_reader_salvages_what_follows_damage():
    """The archives are damaged on purpose."""
    parts = [record(b"one"), record(b"two WARC/1.1\r\n inside"), record(b"three")]
    for pack in (bytes, gzip.compress):
        a, b, c = map(pack, parts)
        assert [r.payload for r in warc.read_archive(a + b + c)] == [b"one", b"two WARC/1.1\r\n inside", b"three"]
        broken = b[:-9] + b"x" + b[-8:]
        got = list(warc.read_archive(a + broken + c))
        assert [r.payload for r in got if r.headers is not None] == [b"one", b"three"]
        gaps = [r for r in got if r.headers is None]
        assert sum(g.length for g in gaps) == len(b) and gaps[0].offset == len(a) and gaps[0].reason
        cut = list(warc.read_archive(a + c[:-7]))
        assert [r.headers is None for r in cut] == [False, True]
    assert list(warc.read_archive(b"")) == []


def test_archives_hold_every_page(spark):
    rows = [(1, "u", "same"), (2, "v\r\n", "same"), (3, None, "é\r\n\r\nWARC/1.1\r\n"), (4, "w", None), (5, "w", ""), (None, "w", "x"), (2, "v", "same")]
    got = warc.archived_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    want = [
        (1, 4, "revisit", 2), (2, 4, "response", None), (2, 4, "response", None),
        (3, len("é\r\n\r\nWARC/1.1\r\n".encode()), "response", None),
        (4, 0, "revisit", 5), (5, 0, "response", None), (None, 1, "response", None),
    ]
    assert sorted(((r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in got), key=str) == sorted(want, key=str)


def archived_by_hand(rows):
    """What the archives must hold, from the pages and the standard library alone."""
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    last = {}
    for page_id, payload in payloads:
        if page_id is not None:
            last[payload] = max(page_id, last.get(payload, page_id))
    found = []
    for page_id, payload in payloads:
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        again = page_id is not None and page_id < last[payload]
        found.append((page_id, len(payload), digest, "revisit" if again else "response", last[payload] if again else None))
    return Counter(found)


def test_archives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 10_000)
    pages = ["<p>one</p>", "WARC/1.1\r\n\r\ninside\r\n\r\n", "é" * 50_000, "", None]
    rows = [(k, f"http://x.example/{k}\r\nX: 1", pages[k % 5]) for k in range(60)]
    rows += [rows[-1], rows[-1], rows[0], (None, None, "<p>one</p>"), (None, None, None)]
    frame = spark.createDataFrame([(*r, 0) for r in rows], "page_id long, url string, html string, size int")
    got = warc.archived_pages(frame.repartition(3)).drop("url").collect()
    assert Counter(map(tuple, got)) == archived_by_hand(rows)
    assert warc.archived_pages(frame.limit(0)).count() == 0


def test_records_have_dates_and_ids_of_their_own(spark):
    scratch = Scratch(spark, "warc-test")
    frame = spark.createDataFrame([(1, "u", "a"), (1, "u", "a"), (None, None, "a")], "page_id long, url string, html string")
    day = datetime.datetime(2024, 3, 1, 12, 30, 5)
    warc.write_archives(frame, f"{scratch.folder}/archives", scratch, captured=day)
    heads = [r.headers for r in warc.read_archives(spark, f"{scratch.folder}/archives").collect()]
    assert len({h["warc-record-id"] for h in heads}) == 3 and {h["warc-date"] for h in heads} == {"2024-03-01T12:30:05Z"}


def test_reading_many_zipped_members_takes_time_in_proportion():
    """Each member is unpacked from its own bytes: the rest of the file is not copied for it."""
    member = gzip.compress(record(b"x" * 100))
    assert sum(r.headers is not None for r in warc.read_archive(member * 3000)) == 3000
    content, end = warc._member(member * 3000, len(member))
    assert content == record(b"x" * 100) and end == 2 * len(member)
