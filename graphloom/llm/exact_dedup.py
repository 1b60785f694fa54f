"""Exact duplicates against an unchanging snapshot, screened by static filters.

A snapshot holds one row per distinct text of the documents it was made from,
in exact buckets by digest, and one binary fuse filter per bucket.  The
distinct digests of new documents are screened by the filters; only those that
pass are joined with the exact buckets, where the bytes themselves decide.
Duplicates among the new documents are grouped on their own.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.llm import fuse_filter
from graphloom.llm.rows import only
from graphloom.llm.scratch import Scratch

#: Digests per bucket, on average; a bucket's filter is built in one task.
BUCKET_ROWS = 50_000


def _digests(batches):
    for batch in batches:
        texts = batch.column("text").cast(pa.large_binary()).to_pylist()
        digests = [hashlib.sha256((t or b"").lower()).digest() for t in texts]
        yield pa.record_batch(
            {
                "doc_id": batch.column("doc_id"),
                "text_key": batch.column("text_key"),
                "digest": pa.array(digests, pa.binary()),
            }
        )


def _lowered(batches):
    for batch in batches:
        texts = batch.column("text").cast(pa.large_binary()).to_pylist()
        yield pa.record_batch(
            {"digest": batch.column("digest"), "content": pa.array([(t or b"").lower() for t in texts], pa.binary())}
        )


def digested(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, digest) of every row; digest is the SHA-256 of the text with A-Z lowered."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    return rows.mapInArrow(_digests, "doc_id long, text_key long, digest binary")


def _keys(digests: pa.ChunkedArray) -> np.ndarray:
    return np.array([int.from_bytes(d[:8], "little") for d in digests.to_pylist()], np.uint64)


def _build_filter(table: pa.Table) -> pa.Table:
    seed, segment, marks = fuse_filter.build(np.unique(_keys(table.column("digest"))))
    return pa.table(
        {
            "bucket": pa.array([table.column("bucket")[0].as_py()], pa.int32()),
            "seed": pa.array([seed], pa.int32()),
            "segment": pa.array([segment], pa.int32()),
            "marks": pa.array([marks], pa.binary()),
        }
    )


def _screen(incoming: pa.Table, filters: pa.Table) -> pa.Table:
    digests = incoming.column("digest")
    if not incoming.num_rows or not filters.num_rows:
        return pa.table({"digest": pa.array([], pa.binary())})
    f = filters.to_pylist()[0]
    passed = fuse_filter.contains(_keys(digests), f["seed"], f["segment"], f["marks"])
    return pa.table({"digest": digests.filter(pa.array(passed))})


def _groups(rows: DataFrame) -> DataFrame:
    """One row per digest: its latest document and its number of rows."""
    return rows.groupBy("digest").agg(
        F.max(F.struct("doc_id", "text_key")).alias("latest"), F.count(F.lit(1)).alias("n")
    )


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("digest"), F.lit(buckets)).cast("int").alias("bucket")


def _contents(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """(digest, content) of the latest document of each group."""
    wanted = groups.select("digest", F.col("latest.doc_id").alias("want_id"), F.col("latest.text_key").alias("want_key"))
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("key"), "text")
    same = F.col("key").eqNullSafe(F.col("want_key")) & F.col("id").eqNullSafe(F.col("want_id"))
    return texts.join(wanted, same).select("digest", "text").mapInArrow(_lowered, "digest binary, content binary")


def duplicate_groups(docs: DataFrame, known: DataFrame, scratch: Scratch) -> DataFrame:
    """Group `docs` with the snapshot made from `known`; both are (doc_id, text) tables.

    Returns doc_id, text_key, digest, the latest document of the row's group
    (struct of doc_id and text_key) and the group's size, for all rows of both.
    """
    old, new = scratch.save("known-digests", digested(known)), scratch.save("new-digests", digested(docs))
    snapshot = scratch.save("snapshot", _groups(old))
    arrived = scratch.save("new-groups", _groups(new))

    buckets = max(1, -(-max(snapshot.count(), arrived.count()) // BUCKET_ROWS))
    filters = scratch.save(
        "filters",
        snapshot.select(_bucket(buckets), "digest")
        .groupBy("bucket")
        .applyInArrow(_build_filter, "bucket int, seed int, segment int, marks binary"),
    )
    positives = scratch.save(
        "positives",
        arrived.select(_bucket(buckets), "digest")
        .groupBy("bucket")
        .cogroup(filters.groupBy("bucket"))
        .applyInArrow(_screen, "digest binary"),
    )

    stored = _contents(known, snapshot.join(positives, "digest", "left_semi"))
    incoming = _contents(docs, arrived.join(positives, "digest", "left_semi"))
    same = stored.withColumnsRenamed({"digest": "d", "content": "c"})
    matches = (
        incoming.join(same, F.col("digest") == F.col("d")).where("content = c").select("digest").distinct()
    )
    both = (
        snapshot.select("digest", "latest", "n", F.lit(0).alias("part"))
        .union(arrived.select("digest", "latest", "n", F.lit(1).alias("part")))
        .join(matches.withColumn("matched", F.lit(True)), "digest", "left")
        .withColumn("side", F.when(F.col("matched"), 0).otherwise(F.col("part")))
    )
    merged = scratch.save(
        "merged",
        both.groupBy("digest", "side")
        .agg(F.max("latest").alias("latest"), F.sum("n").alias("group_size"), F.collect_set("part").alias("parts"))
        .select(F.col("digest").alias("d"), F.explode("parts").alias("p"), "latest", "group_size"),
    )
    scratch.drop("snapshot", "new-groups", "filters", "positives")
    rows = old.withColumn("part", F.lit(0)).union(new.withColumn("part", F.lit(1)))
    return rows.join(merged, (F.col("digest") == F.col("d")) & (F.col("part") == F.col("p"))).select(
        "doc_id", "text_key", "digest", "latest", "group_size"
    )


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group all rows of `docs` (doc_id, text) whose texts are equal after lowering A-Z only.

    The older half by doc_id forms the snapshot and the rest arrives against it.
    Returns doc_id, text_key, keep_id (largest doc_id of the group), group_size,
    kept (doc_id = keep_id) and text_sha256 (hex, of the lowered text).  Null
    texts count as empty, a null doc_id ranks lowest, repeated rows count as
    members of their group, and other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "exact-dedup")
    middle = docs.agg(F.percentile_approx(F.col("doc_id").cast("long"), 0.5)).first()[0]
    older = F.coalesce(F.col("doc_id") <= F.lit(middle), F.lit(False))
    groups = duplicate_groups(docs.where(~older), docs.where(older), scratch)
    return groups.select(
        "doc_id",
        "text_key",
        F.col("latest.doc_id").alias("keep_id"),
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("latest.doc_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        F.col("latest.text_key").alias("keep_key"),
    )


def without_copies(docs: DataFrame) -> DataFrame:
    """`docs` with one row, that of the largest doc_id, for each distinct text; all columns stay."""
    groups = exact_duplicates(docs)
    return only(docs, groups.where("kept and text_key <=> keep_key").select("doc_id", "text_key"))
