"""Draw the documents that read most like a set of target texts, by importance resampling.

Texts are runs of one to three words, found by overlapped scans of the text with
all separators collapsed to single spaces.  The runs of all documents and of all
target texts are counted in hashed buckets; the logarithm of the two shares is a
bucket's gain, and a document weighs the sum of its runs' gains.  Gumbel noise on
the weights makes the largest values a sample without replacement.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.llm.scratch import Scratch
from graphloom.llm.text import plain_terms

BUCKETS = 10_000
#: Words in the longest run.
LONGEST_RUN = 3
#: Documents with fewer words are never drawn.
LEAST_WORDS = 20
#: Runs held in memory for one answer to Spark.
RUNS_AT_ONCE = 2_000_000

#: One scan for each run length; a run starts behind a space (which \K leaves out) and ends before one.
_SCANS = [regex.compile(rb" \K[^ ]+" + rb" [^ ]+" * more + rb"(?= )") for more in range(LONGEST_RUN)]


def run_buckets(text: bytes | None) -> tuple[int, np.ndarray]:
    """The number of words in a UTF-8 text, and the buckets of all its runs."""
    plain = b" " + b" ".join(plain_terms(text)) + b" "
    crc = zlib.crc32
    found = [[crc(m[0]) for m in scan.finditer(plain, overlapped=True)] for scan in _SCANS]
    hashes = np.concatenate([np.array(f, np.uint32) for f in found])
    return len(found[0]), (hashes % BUCKETS).astype(np.uint16)


def _scan(batches):
    names = ["doc_id", "words", "runs"]

    def answer(ids, words, runs):
        return pa.record_batch([pa.array(ids, pa.int64()), pa.array(words, pa.int64()), pa.array(runs, pa.binary())], names)

    for batch in batches:
        ids, words, runs, held = [], [], [], 0
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
            n, buckets = run_buckets(text.as_py())
            ids.append(doc_id)
            words.append(n)
            runs.append(np.sort(buckets).tobytes())
            held += len(buckets)
            if held > RUNS_AT_ONCE:
                yield answer(ids, words, runs)
                ids, words, runs, held = [], [], [], 0
        yield answer(ids, words, runs)


def _count(batches):
    counts = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for runs in batch.column("runs"):
            counts += np.bincount(np.frombuffer(runs.as_buffer(), np.uint16), minlength=BUCKETS)
    used = np.flatnonzero(counts)
    yield pa.record_batch({"bucket": pa.array(used, pa.int64()), "n": pa.array(counts[used], pa.int64())})


def scanned(texts: DataFrame) -> DataFrame:
    """(doc_id, words, runs) of every row of `texts` (doc_id, text); runs holds sorted 16-bit bucket numbers."""
    rows = texts.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(_scan, "doc_id long, words long, runs binary")


def bucket_counts(runs: DataFrame) -> list[int]:
    """How many runs of all rows of `runs` fall into each bucket; each task counts its own first."""
    counts = [0] * BUCKETS
    sums = runs.select("runs").mapInArrow(_count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    for row in sums.collect():  # at most BUCKETS rows
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(docs: list[int], target: list[int]) -> np.ndarray:
    """A thousand times the log-ratio of each bucket's share in the target and in all documents, one run added to each."""
    all_docs, all_target = sum(docs) + BUCKETS, sum(target) + BUCKETS
    gains = [
        math.floor(1000 * math.log((float(t + 1) * all_docs) / (float(s + 1) * all_target)))
        for s, t in zip(docs, target, strict=True)
    ]
    return np.array(gains, np.int64)


def draw(docs: DataFrame, target: DataFrame, percent: int = 5, seed: int = 42) -> DataFrame:
    """Draw `percent` of the documents with at least LEAST_WORDS words, likelier the more they read like `target`.

    `docs` has doc_id and text, `target` text.  Returns for every row of `docs`
    its doc_id, n_features (runs, repeats counted), weight, score (the weight
    with its noise) and rank (from 1, highest score first, then smallest doc_id;
    null if not drawn).  Null and empty texts have no runs and weight 0.  The
    noise depends on `seed` and doc_id only, so repeated rows score alike and
    are ranked one after the other; rows without a doc_id share one noise value
    and come last among equal scores.  Without target texts all buckets of equal
    count gain alike.  Empty tables and other columns are fine.
    """
    scratch = Scratch(docs.sparkSession, "target-sampling")
    runs = scratch.save("runs", scanned(docs), compression="zstd")
    aim = scanned(target.select(F.lit(None).alias("doc_id"), "text"))
    gains = bucket_gains(bucket_counts(runs), bucket_counts(aim))

    def weigh(batches):
        for batch in batches:
            found = [np.frombuffer(r.as_buffer(), np.uint16) for r in batch.column("runs")]
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "words": batch.column("words"),
                    "n_features": pa.array([len(f) for f in found], pa.int64()),
                    "weight": pa.array([int(gains[f].sum()) for f in found], pa.int64()),
                }
            )

    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log(uniform))).cast("long")
    weighed = scratch.save(
        "weighed",
        runs.mapInArrow(weigh, "doc_id long, words long, n_features long, weight long").withColumn(
            "score", F.col("weight") + noise
        ),
    )
    scratch.drop("runs")
    order = [F.desc("score"), F.col("doc_id").asc_nulls_last(), "n_features", "weight"]
    eligible = weighed.where(F.col("words") >= LEAST_WORDS)
    # Sorted over all partitions; the number of a row is its partition's in the high bits and its place in the low ones.
    placed = scratch.save("placed", eligible.orderBy(*order).withColumn("place", F.monotonically_increasing_id()))
    part, place = F.shiftright("place", 33), F.col("place").bitwiseAND((1 << 33) - 1)
    before, starts = 0, []
    for row in placed.groupBy(part.alias("p")).agg(F.count(F.lit(1)).alias("n")).orderBy("p").collect():
        starts.append((row["p"], before))  # one row per partition
        before += row["n"]
    starts = F.broadcast(docs.sparkSession.createDataFrame(starts, "p long, start long"))
    rank = F.col("start") + place + 1
    ranked = placed.join(starts, part == F.col("p")).withColumn("rank", F.when(rank <= percent * before // 100, rank))
    short = weighed.where(F.col("words") < LEAST_WORDS).withColumn("rank", F.lit(None).cast("long"))
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    return ranked.select(*columns).union(short.select(*columns))
