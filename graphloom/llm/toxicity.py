"""Toxicity of documents by a weighted lexicon.

Texts are folded first: letters that only look Latin and digits that stand for
letters become the letters they imitate.  An Aho-Corasick automaton then finds
the lexicon's words and word beginnings.  Their weights, learned from labelled
documents, are summed up and normalised by the text's length; matches inside an
exception phrase do not count.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Cyrillic and Greek letters that look like Latin ones, and the digits and signs written for letters.
LOOKALIKES = str.maketrans(
    "авекмнорстухіјѕԁһ" "αεικνορτυχ" "0134578@$",
    "abekmhopctyxijsdh" "aeikvoptux" "oieastbas",
)
#: Harmless phrases that hold a word which is an insult elsewhere.
EXCEPTIONS = (
    "trash can", "trash bin", "trash bag", "clown fish", "class clown", "idiot proof",
    "worthless currency", "pond scum", "soap scum",
)
BEGINNINGS = range(3, 9)
#: Labelled documents used to learn the lexicon (three quarters) and its scale (the rest).
FIT_ROWS = 20_000
LEAST_DOCUMENTS = 5
LEAST_WEIGHT = 2.5

_WORD = re.compile(r"[^\W_]+")


def folded_words(text: str) -> list[str]:
    return _WORD.findall(text.lower().translate(LOOKALIKES))


def _entries(word: str) -> list[str]:
    """The lexicon entries that can match a word: its beginnings, and the word itself."""
    return [f" {word[:n]}" for n in BEGINNINGS if n <= len(word)] + [f" {word} "]


def _count_entries(batches):
    """Documents per entry in this partition, toxic and other ones."""
    toxic, other = Counter(), Counter()
    for batch in batches:
        for text, label in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
            found = {e for w in set(folded_words(text or "")) for e in _entries(w)}
            (toxic if label else other).update(found)
    names = list(toxic.keys() | other.keys())
    for k in range(0, len(names), 100_000):
        part = names[k : k + 100_000]
        yield pa.record_batch(
            {
                "entry": pa.array(part, pa.string()),
                "toxic": pa.array([toxic[e] for e in part], pa.int64()),
                "other": pa.array([other[e] for e in part], pa.int64()),
            }
        )


@dataclass
class Lexicon:
    """Weighted entries, exception phrases, and the scale that turns matches into a score."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    scale: tuple[float, float, float] = (-4.0, 1.0, 1.0)

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(entry, (len(entry), weight))
        for phrase in self.exceptions:
            phrase = f" {' '.join(folded_words(phrase))} "
            found.add_word(phrase, (len(phrase), None))
        found.make_automaton()
        return found

    def features(self, text: str, automaton: ahocorasick.Automaton) -> tuple[float, float]:
        """Total weight of the matched words on a log scale, and their weight per hundred words."""
        words = folded_words(text)
        if not words or not len(automaton):
            return 0.0, 0.0
        best: dict[int, float] = {}
        spared = []
        for end, (size, weight) in automaton.iter(f" {' '.join(words)} "):
            start = end + 1 - size
            if weight is None:
                spared.append((start, end))
            elif weight > best.get(start, 0.0):
                best[start] = weight
        total = sum(w for at, w in best.items() if not any(s <= at < e for s, e in spared))
        return math.log1p(total), min(100 * total / (len(words) + 20), 50.0)

    def score(self, features: np.ndarray) -> np.ndarray:
        base, total, share = self.scale
        return 1 / (1 + np.exp(-np.clip(base + features @ np.array([total, share]), -30, 30)))


def _fit_scale(features: np.ndarray, toxic: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression by Newton steps, with a small penalty that keeps it finite."""
    x = np.column_stack([np.ones(len(features)), features])
    w = np.zeros(3)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (toxic - p) - 0.05 * w
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(3)
        w = w + np.linalg.solve(curve, slope)
    return tuple(float(v) for v in w)


def learn_lexicon(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> Lexicon:
    """Learn from `docs` (doc_id, text) and `labels` (doc_id, toxic).

    At most `fit_rows` labelled documents are used, chosen by a hash of their
    ids.  Unlabelled rows and null texts or ids are left out, and equal texts
    count once.  Without toxic documents the lexicon is empty.
    """
    chosen = (
        labels.select(F.col("doc_id").cast("long").alias("want"), F.col("toxic").cast("int").alias("toxic"))
        .where("want is not null and toxic is not null")
        .groupBy("want").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("want"), "want")
        .limit(fit_rows)
    )
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").where("text is not null")
    rows = (
        texts.join(F.broadcast(chosen), F.col("id") == F.col("want"))  # fit_rows bounds it
        .withColumn("quarter", F.pmod(F.xxhash64("text"), F.lit(4)))
        .dropDuplicates(["text"])
        .select("text", "toxic", "quarter")
        .persist()
    )
    try:
        sizes = {r["toxic"]: r["n"] for r in rows.where("quarter > 0").groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
        n_toxic, n_other = sizes.get(1, 0), sizes.get(0, 0)
        odds = F.log((F.col("toxic") + 0.5) / (n_toxic + 1)) - F.log((F.col("other") + 0.5) / (n_other + 1))
        entries = (
            rows.where("quarter > 0")
            .select("text", "toxic")
            .mapInArrow(_count_entries, "entry string, toxic long, other long")
            .groupBy("entry")
            .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
            .where(F.col("toxic") >= LEAST_DOCUMENTS)
            .select("entry", odds.alias("weight"))
            .where(F.col("weight") >= LEAST_WEIGHT)
            .collect()  # bounded by the words of fit_rows documents
        )
        lexicon = Lexicon({r["entry"]: r["weight"] for r in entries})
        if not entries:
            return lexicon
        measured = rows.where("quarter = 0").select("text", "toxic").mapInArrow(
            _measure(lexicon), "toxic int, total double, share double"
        ).toPandas()
    finally:
        rows.unpersist()
    if measured["toxic"].nunique() == 2:
        lexicon.scale = _fit_scale(measured[["total", "share"]].to_numpy(), measured["toxic"].to_numpy())
    return lexicon


def _measure(lexicon: Lexicon):
    def measure(batches):
        automaton = lexicon.automaton()
        for batch in batches:
            f = np.array([lexicon.features(t, automaton) for t in batch.column("text").to_pylist()]).reshape(-1, 2)
            yield pa.record_batch({"toxic": batch.column("toxic"), "total": pa.array(f[:, 0]), "share": pa.array(f[:, 1])})

    return measure


def toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """`docs` with a column `toxicity_score` from 0 to 1; higher means likelier toxic.

    The whole text counts; null counts as empty.  All other columns and rows
    stay as they are, and an existing column of that name is replaced.
    """

    @F.pandas_udf("double")
    def scored(texts):
        import pandas as pd

        automaton = lexicon.automaton()
        f = np.array([lexicon.features(t or "", automaton) for t in texts]).reshape(-1, 2)
        return pd.Series(lexicon.score(f))

    return docs.withColumn("toxicity_score", scored("text"))
