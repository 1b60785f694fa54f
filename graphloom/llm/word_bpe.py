"""BPE encoding with word ends: merges by rank from a queue, over a linked list of symbols.

The file is a `tokenizers` JSON file.  A text is normalised and cut into words,
and a word's bytes become symbols, the last one marked as the word's end.  The
neighbouring pair with the lowest merge rank is joined, leftmost first, until no
pair can be; entries of the queue whose pair is gone are skipped.  Decoding puts
the vocabulary's strings together.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import unicodedata

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: One Python worker remembers stretches of up to twice as many characters; a longer one than KEPT_CHARS is not kept.
REMEMBERED_CHARS = 2_500_000
KEPT_CHARS = 64
#: Rows returned to Spark together.
ROWS_AT_ONCE = 256


def byte_symbols() -> list[str]:
    """The character that stands for each byte: itself if it is visible, else the next one from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(spare)) for b in range(256)]


class WordBpe:
    """Encoder and decoder of one BPE file that lower-cases, drops white space and marks word ends."""

    def __init__(self, file: bytes):
        spec = json.loads(file)
        model, steps = spec["model"], spec["pre_tokenizer"]["pretokenizers"]
        forms = [n["type"] for n in spec["normalizer"]["normalizers"]]
        if model["type"] != "BPE" or not model["end_of_word_suffix"] or forms != ["NFC", "Replace", "Lowercase"]:
            raise ValueError("the file must be a BPE model with word ends over lower-cased NFC text")
        if [s["type"] for s in steps] != ["Split", "ByteLevel"] or spec["decoder"] is not None:
            raise ValueError("the file must split words by a pattern, then into bytes, and have no decoder")
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        self.token = {i: t for t, i in vocab.items()}
        self.inner = [vocab[c] for c in byte_symbols()]
        self.last = [vocab[c + end] for c in byte_symbols()]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        #: (left id, right id) -> (rank, id of both together)
        self.merges = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.word = regex.compile(steps[0]["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token.update({i: t for t, i in self.special.items()})
        by_length = sorted(self.special, key=len, reverse=True)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, by_length)) + ")") if by_length else None
        #: What stretches gave; those not met again for a while are forgotten.
        self.recent: dict[str, tuple[str, int, str]] = {}
        self.older: dict[str, tuple[str, int, str]] = {}
        self.chars = 0

    def word_ids(self, word: str) -> list[int]:
        """The ids of one word."""
        data = word.encode()
        ids = [self.inner[b] for b in data[:-1]] + [self.last[data[-1]]]
        merges, size = self.merges, len(ids)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        queue = []
        for k in range(size - 1):
            found = merges.get((ids[k], ids[k + 1]))
            if found:
                queue.append((found[0], k, found[1]))
        heapq.heapify(queue)
        while queue:
            rank, at, joined = heapq.heappop(queue)
            right = after[at]
            if ids[at] < 0 or right == size or merges.get((ids[at], ids[right])) != (rank, joined):
                continue  # one of the two symbols has been joined with another since
            ids[at], ids[right] = joined, -1
            after[at] = after[right]
            if after[at] < size:
                before[after[at]] = at
            for left in (before[at], at):
                if left >= 0 and after[left] < size:
                    found = merges.get((ids[left], ids[after[left]]))
                    if found:
                        heapq.heappush(queue, (found[0], left, found[1]))
        return [i for i in ids if i >= 0]

    def decode(self, ids: list[int]) -> str:
        """The vocabulary's strings, word ends included, with a space between two of them."""
        return " ".join([self.token[i] for i in ids])

    def _stretch(self, text: str) -> tuple[str, int, str]:
        """The ids of a stretch without spaces joined by spaces, their number, and the text they decode to."""
        done = self.older.get(text)
        if done is None:
            ids = [i for word in self.word.findall(text) for i in self.word_ids(word)]
            done = " ".join(map(str, ids)), len(ids), self.decode(ids)
        if len(text) <= KEPT_CHARS:
            if self.chars > REMEMBERED_CHARS:
                self.older, self.recent, self.chars = self.recent, {}, 0
            self.recent[text] = done
            self.chars += len(text)
        return done

    def _plain(self, text: str) -> list[tuple[str, int, str]]:
        """What the stretches between spaces and line breaks give, in a text without special tokens.

        No word reaches across white space.  Every character is lower-cased on
        its own, a sigma at a word's end too.
        """
        known = self.recent.get
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower().replace("\n", " ")
        return [p for p in [known(s) or self._stretch(s) for s in text.split(" ")] if p[1]]

    def round_trip(self, text: str) -> tuple[str, int, str]:
        """All ids of a text joined by spaces, their number, and the text they decode to."""
        parts = []
        for k, part in enumerate(self.specials.split(text) if self.specials else [text]):
            parts += [(str(self.special[part]), 1, part)] if k % 2 else self._plain(part)
        if not parts:
            return "", 0, ""
        ids, sizes, decoded = zip(*parts, strict=True)
        return " ".join(ids), sum(sizes), " ".join(decoded)


_encoders: dict[str, WordBpe] = {}


def _encoder(file: bytes) -> WordBpe:
    """This process's encoder for the file; kept between tasks with the words it has seen."""
    name = hashlib.sha256(file).hexdigest()
    if name not in _encoders:
        _encoders.clear()
        _encoders[name] = WordBpe(file)
    return _encoders[name]


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode every whole text of `docs` (doc_id, text) with a BPE file with word ends, and decode it again.

    Returns doc_id, n_tokens, ids (decimal ids joined by spaces; no ids are
    added) and decoded (the vocabulary's strings of those ids, joined by
    spaces).  A special token's own text in a document becomes that token.  Null
    texts count as empty and have no ids; repeated rows and null doc_ids stay as
    they are, an empty table gives an empty one, and other columns are ignored.
    `tokenizer_file` is read where this function is called.
    """
    with open(tokenizer_file, "rb") as f:
        file = f.read()

    def encode(batches):
        encoder = _encoder(file)
        for batch in batches:
            for k in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(k, ROWS_AT_ONCE)
                done = [encoder.round_trip(t or "") for t in part.column("text").to_pylist()]
                yield pa.record_batch(
                    {
                        "doc_id": part.column("doc_id"),
                        "n_tokens": pa.array([d[1] for d in done], pa.int64()),
                        "ids": pa.array([d[0] for d in done], pa.string()),
                        "decoded": pa.array([d[2] for d in done], pa.string()),
                    }
                )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(encode, "doc_id long, n_tokens long, ids string, decoded string")
