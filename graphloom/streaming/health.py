"""Crawl health over arriving items: how many come in each day, and how many lack a field.

A changed page layout shows only as missing values, so the counts are kept while
the crawl runs.  They live in the checkpointed state store, one small row per day.
No item is ever too late to count, and a restart goes on from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.streaming.dedup import read_items_stream

FIELDS = ("title", "maker", "price", "rating", "raters")
_DAY_MICROS = 86_400_000_000


def daily_counts(items: DataFrame) -> DataFrame:
    """Items per UTC day, and those without each field or without links; `items` may be a stream.

    Only null counts as missing, and an empty or null links list as no links.
    """
    # counted from the epoch, since a date cast would follow the session's time zone
    day = F.date_from_unix_date(F.floor(F.unix_micros("crawled_at") / _DAY_MICROS).cast("int"))
    return items.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("items"),
        *[F.count_if(F.col(f).isNull()).alias(f"no_{f}") for f in FIELDS],
        F.count_if(F.coalesce(F.size("links"), F.lit(0)) <= 0).alias("no_links"),
    )


def _write_batch(out: str):
    def write(counts: DataFrame, batch_id: int) -> None:
        # the whole table each time, in a folder that a replayed batch replaces
        counts.coalesce(1).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    return write


def health_stream_job(
    spark: SparkSession, source: str, out: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """Count all crawl items available at `source`; the same `out` and `checkpoint` continue earlier runs.

    Each micro-batch stores the counts so far under `out`; the latest are returned.
    """
    schema = spark.read.parquet(source).schema
    counts = daily_counts(read_items_stream(spark, source, schema, max_files))
    query = (
        counts.writeStream.foreachBatch(_write_batch(out))
        .option("checkpointLocation", checkpoint)
        .outputMode("complete")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    stored = spark.read.schema(counts.schema.add("batch", "long")).parquet(out)
    return stored.where(F.col("batch") == stored.agg(F.max("batch")).scalar()).drop("batch")
