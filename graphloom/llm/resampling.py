"""Select documents that read like chosen good text, by importance resampling.

Two generative models count hashed word n-grams: one over good documents, one
over all documents.  A document's importance is the ratio of its probabilities
under both.  Adding Gumbel noise to the logarithm and taking the largest values
draws a sample without replacement in proportion to the importance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.llm.scratch import Scratch
from graphloom.llm.text import chunks, scramble, string_buffers, word_hashes

#: Hash values of the words and word pairs that the models count.
CELLS = 1 << 14
#: Good documents that the target model reads at most.
FIT_ROWS = 20_000


def _grams(column: pa.Array):
    """For each text, the cells of its words and of its pairs of neighbouring words.

    A word followed by itself is the same pair whatever the word.
    """
    data, offsets = string_buffers(column)
    for a, b in chunks(offsets):
        words, bounds = word_hashes(data, offsets[a : b + 1], signs_apart=True)
        pairs = scramble(words[:-1] * np.uint64(3) + words[1:]) if len(words) else words
        if len(words):
            pairs[words[:-1] == words[1:]] = 0
        single, double = (words % np.uint64(CELLS)).astype(np.int64), (pairs % np.uint64(CELLS)).astype(np.int64)
        for s, e in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            yield np.concatenate((single[s:e], double[s : max(s, e - 1)] + CELLS))


def _count(batches):
    counts = np.zeros(2 * CELLS, np.int64)
    for batch in batches:
        for cells in _grams(batch.column("text")):
            counts += np.bincount(cells, minlength=2 * CELLS) if len(cells) > CELLS else 0
            if len(cells) <= CELLS:
                np.add.at(counts, cells, 1)
    used = np.flatnonzero(counts)
    yield pa.record_batch({"cell": pa.array(used, pa.int64()), "n": pa.array(counts[used], pa.int64())})


def gram_model(texts: DataFrame) -> np.ndarray:
    """Log-probabilities of the cells over all rows of `texts` (text); words and pairs each sum to 1."""
    counts = np.ones((2, CELLS))
    rows = texts.mapInArrow(_count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    for r in rows.collect():  # at most 2 * CELLS rows
        counts.ravel()[r["cell"]] += r["n"]
    return np.log(counts / counts.sum(axis=1, keepdims=True)).ravel()


def importance(docs: DataFrame, target: np.ndarray, raw: np.ndarray) -> DataFrame:
    """(doc_id, text_key, importance): the log-ratio of each whole text under the two models."""
    ratio = target - raw

    def weigh(batches):
        for batch in batches:
            weights = [float(ratio[c].sum()) for c in _grams(batch.column("text"))]
            yield pa.record_batch(
                {"doc_id": batch.column("doc_id"), "text_key": batch.column("text_key"), "importance": pa.array(weights, pa.float64())}
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    return rows.mapInArrow(weigh, "doc_id long, text_key long, importance double")


def resample(docs: DataFrame, good: DataFrame, share: float, seed: int = 0) -> DataFrame:
    """Draw `share` of the rows of `docs` (doc_id, text), likelier the more they read like `good` (doc_id).

    The target model reads the texts of at most FIT_ROWS of the good ids, chosen
    by a hash; the raw model reads every document.  Returns doc_id, text_key,
    importance (log-ratio) and draw (with its Gumbel noise) of the drawn rows.
    Null and empty texts have importance 0, repeated rows are drawn together but
    for the last place, and the draw depends on `seed` and the rows only.  With
    no good documents every document is equally likely.
    """
    scratch = Scratch(docs.sparkSession, "resampling")
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    ids = good.select(F.col("doc_id").cast("long").alias("want")).where("want is not null").distinct()
    ids = ids.orderBy(F.xxhash64("want"), "want").limit(FIT_ROWS)
    chosen = texts.join(F.broadcast(ids), F.col("id") == F.col("want"), "left_semi").select("text")
    target, raw = gram_model(chosen), gram_model(texts.select("text"))
    if not np.ptp(target):
        raw = target
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text_key"), 11) + 0.5) / float(1 << 53)
    drawn = importance(docs, target, raw).withColumn("draw", F.col("importance") - F.log(-F.log(uniform)))
    order = [F.desc("draw"), F.col("doc_id")]
    ranked = scratch.save(
        "ranked", drawn.repartitionByRange(*order).withColumn("part", F.spark_partition_id())
    )
    # One row per partition: those above the limit are taken whole, one in part.
    sizes = ranked.groupBy("part").agg(F.count(F.lit(1)).alias("n")).orderBy("part").collect()
    left = round(share * sum(r["n"] for r in sizes))
    last = -1
    for r in sizes:
        last = r["part"]
        if r["n"] >= left:
            break
        left -= r["n"]
    whole = ranked.where(F.col("part") < last)
    return whole.union(ranked.where(F.col("part") == last).orderBy(*order).limit(left)).drop("part")
