"""Choose rows of a table by (doc_id, text) while keeping all of its columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def packed(docs: DataFrame) -> DataFrame:
    """Each row whole in one column `row`, so that no column name can clash, with its key columns."""
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    return docs.select(
        whole.alias("row"), F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("key")
    )


def only(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of `docs` that `chosen` (doc_id, text_key) names; of repeated rows one stays."""
    wanted = chosen.select(F.col("doc_id").alias("want_id"), F.col("text_key").alias("want_key"))
    return (
        packed(docs)
        .join(wanted, F.col("key").eqNullSafe(F.col("want_key")) & F.col("id").eqNullSafe(F.col("want_id")), "left_semi")
        .dropDuplicates(["id", "key"])
        .select("row.*")
    )
