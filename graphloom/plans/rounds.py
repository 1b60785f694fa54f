"""Round tables of iterative jobs, written to a shared folder.

Each round's result is written as Parquet under `<folder>/round=NNNN`.
Writing a round cuts the lineage (the next round reads files, so plans do not
grow and a lost executor costs at most the current round), and a round
folder with its `_SUCCESS` marker is complete, so a restarted job resumes
after the last complete round.  Round summaries (row counts, largest change)
are observed metrics of the write itself; on resume they are recomputed from
the round's rows.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from graphloom.operators import columns as co


def own_folder(folder: str, rows: DataFrame, **settings) -> str:
    """The subfolder of `folder` for runs over exactly these rows with these settings.

    A rerun over other input thus never meets old rounds, and an interrupted
    run finds its own again.  The order of the rows does not matter.
    """
    seen = rows.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))).first()
    name = hashlib.sha256(repr((tuple(seen), sorted(settings.items()))).encode()).hexdigest()
    return f"{folder.rstrip('/')}/run-{name[:16]}"


class RoundStore:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def round_path(self, t: int) -> str:
        return self.path(f"round={t:04d}")

    def write(self, name: str, df: DataFrame) -> None:
        df.write.mode("overwrite").option("compression", "zstd").parquet(self.path(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def complete(self, name: str) -> bool:
        """True when `name` was written by a job that committed (its `_SUCCESS` marker exists)."""
        try:
            self.spark.read.text(f"{self.path(name)}/_SUCCESS").schema
            return True
        except AnalysisException:
            return False

    def save_round(self, t: int, df: DataFrame, *metrics) -> dict:
        """Write round `t`; return the observed `rows` count and `metrics` of the written rows."""
        obs = Observation(f"round_{t}_{uuid.uuid4().hex[:8]}")
        observed = df.observe(obs, F.count(F.lit(1)).alias("rows"), *metrics)
        observed.write.mode("overwrite").option("compression", "zstd").parquet(self.round_path(t))
        return dict(obs.get)

    def stored_round(self, t: int) -> DataFrame:
        """Round `t` as it was written."""
        return self.spark.read.parquet(self.round_path(t))

    def load_round(self, t: int) -> DataFrame:
        """The rows of round `t`; a matrix stored by column reads as its cells `(row, col, val)`."""
        stored = self.stored_round(t)
        return co.cells(stored) if co.is_packed(stored) else stored

    def round_metrics(self, t: int, *metrics) -> dict:
        """Recompute a stored round's metrics from its rows (used when resuming)."""
        row = self.stored_round(t).agg(F.count(F.lit(1)).alias("rows"), *metrics).first()
        return row.asDict()

    def last_complete_round(self, first: int = 0) -> int | None:
        """The highest t such that rounds first..t are all complete, or None."""
        t = first - 1
        while self.complete(f"round={t + 1:04d}"):
            t += 1
        return t if t >= first else None
