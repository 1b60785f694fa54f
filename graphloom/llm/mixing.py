"""Mix sources to target weights by weighted fair queueing.

Every source's documents stand in a shuffled queue.  A document's virtual
finish time is the number of its source's words up to its middle, divided by the
source's target; a source that must give more words than it has queues again
behind its first turn.  In the order of these times all sources advance in
proportion to their targets.  All turns are sorted by time over all sources, and
the mix ends where the total budget is used up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from graphloom.llm.rows import packed
from graphloom.llm.scratch import Scratch

#: Times that a document may be taken.
MOST_TURNS = 2
#: Rows whose running total one task computes.
CELL_ROWS = 20_000


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float) -> DataFrame:
    """Add `target` to `sources` (source, source_size): the words to take from each.

    The targets share `share` times all words by weight; the sources in code
    point order, null last, take the `weights` in turn.  No target exceeds
    MOST_TURNS times its source: the excess goes to the others by weight, until
    none is above.
    """
    by_name = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1)
    most = MOST_TURNS * F.col("source_size")
    # The sources that reach their limit first are those with the least room per weight.
    by_room = Window.partitionBy(F.lit(0)).orderBy(most / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = by_room.rowsBetween(Window.unboundedPreceding, -1)
    later = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(earlier), F.lit(0))
    level = F.when(left <= F.sum("weight").over(later) * most / F.col("weight"), left / F.sum("weight").over(later))
    return (
        sources.withColumn("weight", weight)
        .withColumn("level", level)
        .withColumn("level", F.max("level").over(everything))
        .withColumn("target", F.least(most.cast("double"), F.coalesce(F.col("level") * F.col("weight"), most.cast("double"))))
        .select("source", "source_size", "target")
    )


def fair_queue(
    docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, seed: int = 0
) -> DataFrame:
    """One row per row of `docs` (doc_id, text, source): its words and its turns in the mix.

    Returns doc_id, text_key, size (words), source, source_size, target, turns
    (times that the mix takes the document) and first_time (virtual finish time
    of its first turn).  Null texts and null doc_ids are allowed, a null source
    is a source of its own, and rows equal in doc_id, text and source share one
    place in the queue.  The order depends on `seed` and the rows only, so reruns
    agree.  Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "mixing")
    sized = scratch.save(
        "sized",
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.xxhash64("text").alias("text_key"),
            F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
            F.col("source").cast("string").alias("source"),
        ).withColumn("order", F.xxhash64(F.lit(seed), "doc_id", "text_key")),
    )
    n = sized.count()
    cells = 1 << max(0, (n // CELL_ROWS)).bit_length()
    cell = F.shiftrightunsigned("order", 64 - cells.bit_length() + 1) if cells > 1 else F.lit(0).cast("long")
    sums = scratch.save(
        "sums", sized.groupBy("source", cell.alias("cell")).agg(F.sum("size").alias("words"))
    )
    targets = source_targets(sums.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share)
    before = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.withColumn("start", F.coalesce(F.sum("words").over(before), F.lit(0)))
    t = targets.withColumnRenamed("source", "s")
    starts = scratch.save(
        "starts",
        starts.join(t, F.col("source").eqNullSafe(F.col("s"))).select(
            F.col("source").alias("s"), F.col("cell").alias("c"), "start", "source_size", "target"
        ),
    )
    queue = Window.partitionBy("source", "cell").orderBy("order", "doc_id", "text_key")
    running = F.sum("size").over(queue)
    placed = sized.withColumn("cell", cell).withColumn("running", running)
    middle = F.col("start") + F.col("running") - F.col("size") / 2
    times = [
        F.when(F.col("target") > 0, (middle + k * F.col("source_size")) / F.col("target")).otherwise(0.0)
        for k in range(MOST_TURNS)
    ]
    timed = scratch.save(
        "timed",
        placed.join(starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("cell") == F.col("c"))).select(
            "doc_id", "text_key", "size", "source", "source_size", "target", F.array(*times).alias("times")
        ),
    )
    budget = targets.agg(F.sum("target")).first()[0] or 0.0
    end = _end_of_budget(timed.select("size", F.explode("times").alias("time")), budget, scratch)
    scratch.drop("sums", "starts", "sized")
    return timed.select(
        "doc_id", "text_key", "size", "source", "source_size", "target",
        F.size(F.filter("times", lambda time: time <= end)).alias("turns"),
        F.col("times")[0].alias("first_time"),
    )


def _end_of_budget(turns: DataFrame, budget: float, scratch: Scratch) -> float:
    """The time of the last of `turns` (size, time) that fits the budget when all are taken in order of time.

    The turns are sorted by ranges of time.  The ranges' totals, one row each,
    name the range in which the budget ends, and only that one is summed turn by turn.
    """
    line = scratch.save("line", turns.repartitionByRange("time").withColumn("part", F.spark_partition_id()))
    ranges = line.groupBy("part").agg(F.sum("size").alias("words"), F.max("time").alias("last")).orderBy("part").collect()
    end, used = 0.0, 0
    for r in ranges:
        if used + r["words"] > budget:
            running = F.sum("size").over(Window.partitionBy("part").orderBy("time"))
            summed = line.where(F.col("part") == r["part"]).select("time", running.alias("running"))
            inside = summed.where(F.col("running") <= budget - used).agg(F.max("time")).first()[0]
            end = end if inside is None else inside
            break
        end, used = r["last"], used + r["words"]
    scratch.drop("line")
    return end


def mixed(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, seed: int = 0) -> DataFrame:
    """The mix itself: rows of `docs` with all their columns, in the order of their finish times.

    A document taken twice appears twice, the second time a whole turn of its
    source later.
    """
    queue = fair_queue(docs, weights, share, seed).where("turns > 0")
    queue = queue.groupBy("doc_id", "text_key", "source").agg(
        F.max(F.struct("turns", "first_time", (F.col("source_size") / F.col("target")).alias("turn"))).alias("q")
    )
    queue = queue.select(F.col("doc_id").alias("want_id"), F.col("text_key").alias("want_key"), F.col("source").alias("from"), "q")
    same = (
        F.col("key").eqNullSafe(F.col("want_key"))
        & F.col("id").eqNullSafe(F.col("want_id"))
        & F.col("row.source").eqNullSafe(F.col("from"))
    )
    taken = packed(docs).join(queue, same).withColumn("k", F.explode(F.sequence(F.lit(0), F.col("q.turns") - 1)))
    time = F.col("q.first_time") + F.col("k") * F.coalesce("q.turn", F.lit(0.0))
    return taken.withColumn("time", time).orderBy("time", "id", "k").select("row.*")
