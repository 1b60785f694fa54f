"""SentencePiece BPE encoding and decoding by the last token of every prefix.

In a BPE encoding the last token of each prefix is unique, and a sequence of
tokens is an encoding exactly when every neighbouring pair of them is one.  An
automaton finds the pieces that end at a position; the one that is compatible
with the last token before it is stored, and the ids are then read backwards.

No piece reaches across the start of a word or mixes letters with other
characters, so a text is cut there and a distinct word is encoded once per worker.
"""

from __future__ import annotations

import hashlib
import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

SPACE = "▁"
#: Words and pairs remembered by one Python worker.
REMEMBERED_WORDS = 400_000
REMEMBERED_PAIRS = 2_000_000
#: Rows returned to Spark together.
ROWS_AT_ONCE = 256

class PieceEncoder:
    """Encoder and decoder of one SentencePiece BPE model with byte fallback."""

    def __init__(self, model: bytes):
        spec = sentencepiece_model_pb2.ModelProto()
        spec.ParseFromString(model)
        rules = spec.normalizer_spec
        if spec.trainer_spec.model_type != 2 or not spec.trainer_spec.byte_fallback:
            raise ValueError("the model must be a BPE model with byte fallback")
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix:
            raise ValueError("the model must keep texts as they are, with a leading space")
        self.score: dict[str, float] = {}
        self.text: dict[int, str] = {}
        self.byte_id = [0] * 256
        self.pieces = ahocorasick.Automaton()
        for i, p in enumerate(spec.pieces):
            if p.type == p.BYTE:
                self.byte_id[int(p.piece[3:-1], 16)] = i
            elif p.type == p.NORMAL:
                self.score[p.piece], self.text[i] = p.score, p.piece
                self.pieces.add_word(p.piece, (i, len(p.piece)))
        self.pieces.make_automaton()
        alphabet = {c for piece in self.score for c in piece}
        if not alphabet <= self.score.keys():
            raise ValueError("every character of a piece must be a piece")
        letters = re.escape("".join(sorted(filter(str.isalpha, alphabet))))
        #: Spaces before a run of letters or of other characters, or at the end.
        self.word = re.compile(f"{SPACE}*(?:[{letters}]+|[^{SPACE}{letters}]+)|{SPACE}+")
        if not all(map(self.word.fullmatch, self.score)):
            raise ValueError("a piece reaches across words")
        self.foreign = re.compile("([^" + re.escape("".join(sorted(alphabet))) + "])")
        self.byte_of = {i: b for b, i in enumerate(self.byte_id)}
        self.first = dict.fromkeys(self.text, True)
        self.follows: dict[int, dict[int, bool]] = {i: {} for i in self.text}
        self.pairs = 0
        self.words: dict[str, tuple[str, int, str]] = {}

    def _merge(self, text: str) -> list[str]:
        """Join the best-scored neighbouring pair, leftmost first, until none forms a piece."""
        parts = list(text)
        while len(parts) > 1:
            best, at = None, -1
            for k in range(len(parts) - 1):
                score = self.score.get(parts[k] + parts[k + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, k
            if best is None:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def compatible(self, left: int, right: int) -> bool:
        """Whether the two pieces stay apart when their text is encoded."""
        if self.pairs >= REMEMBERED_PAIRS:
            for known in self.follows.values():
                known.clear()
            self.pairs = 0
        a, b = self.text[left], self.text[right]
        self.pairs += 1
        known = self.follows[left][right] = self._merge(a + b) == [a, b]
        return known

    def _span_ids(self, span: str) -> list[int]:
        """The ids of a stretch of characters that are all pieces.

        `last` holds the last piece of each prefix, `after` what is known to
        fit behind it; the entry at -1 stands for the empty prefix.
        """
        last, after = [None] * (len(span) + 1), [None] * (len(span) + 1)
        after[-1] = self.first
        for end, match in self.pieces.iter(span):
            if after[end] is None:
                piece, size = match
                before = after[end - size]
                if before is not None:
                    fits = before.get(piece)
                    if fits is None:
                        fits = self.compatible(last[end - size][0], piece)
                    if fits:
                        last[end], after[end] = match, self.follows[piece]
        ids, end = [], len(span) - 1
        while end >= 0:
            piece, size = last[end]
            ids.append(piece)
            end -= size
        return ids[::-1]

    def word_ids(self, word: str) -> list[int]:
        """The ids of one word; a character outside the vocabulary becomes its bytes."""
        if not self.foreign.search(word):
            return self._span_ids(word)
        ids = []
        for k, part in enumerate(self.foreign.split(word)):
            ids += [self.byte_id[b] for b in part.encode()] if k % 2 else self._span_ids(part)
        return ids

    def _word(self, word: str) -> tuple[str, int, str]:
        """The word's ids joined by commas, their number, and the text they decode to."""
        if len(self.words) >= REMEMBERED_WORDS:
            self.words.clear()
        ids = self.word_ids(word)
        text = self._surface(ids)
        known = self.words[word] = (",".join(map(str, ids)), len(ids), word if text == word else text)
        return known

    def round_trip(self, text: str) -> tuple[str, int, str]:
        """All ids of a text joined by commas, their number, and the text they decode to."""
        if not text:
            return "", 0, ""
        known = self.words.get
        parts = [known(w) or self._word(w) for w in self.word.findall(SPACE + text.replace(" ", SPACE))]
        ids, sizes, surfaces = zip(*parts, strict=True)
        return ",".join(ids), sum(sizes), _plain("".join(surfaces))

    def _surface(self, ids: list[int]) -> str:
        """The pieces' text, before the spaces are restored."""
        out, pending = [], bytearray()
        for i in ids:
            b = self.byte_of.get(i)
            if b is not None:
                pending.append(b)
                continue
            if pending:
                out.append(pending.decode("utf-8", errors="replace"))
                pending.clear()
            out.append(self.text.get(i, ""))
        out.append(pending.decode("utf-8", errors="replace"))
        return "".join(out)

    def decode(self, ids: list[int]) -> str:
        """The text of the ids: bytes that form no character become U+FFFD, the leading space goes."""
        return _plain(self._surface(ids))


def _plain(surface: str) -> str:
    return surface.removeprefix(SPACE).replace(SPACE, " ")


_encoders: dict[str, PieceEncoder] = {}


def _encoder(model: bytes) -> PieceEncoder:
    """This process's encoder for the model; kept between tasks with the words it has seen."""
    name = hashlib.sha256(model).hexdigest()
    if name not in _encoders:
        _encoders.clear()
        _encoders[name] = PieceEncoder(model)
    return _encoders[name]


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode every whole text of `docs` (doc_id, text) with a SentencePiece BPE model, and decode it again.

    Returns doc_id, n_tokens, ids (decimal ids joined by commas; no begin or end
    id) and decoded (the text of those ids).  Null texts count as empty and have
    no ids; repeated rows and null doc_ids stay as they are.  Other columns are
    ignored.  `model_file` is read where this function is called.
    """
    with open(model_file, "rb") as f:
        model = f.read()

    def encode(batches):
        encoder = _encoder(model)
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
