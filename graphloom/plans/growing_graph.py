"""A stored graph that grows by batches of crawl items, without being built anew.

The folder holds `nodes` and `edges`, each with one subfolder per batch, and
`num_vertices`.  A batch's edges are written before its nodes, and only batches
whose nodes are complete are read.  Nodes decide what is new, so an update that
was interrupted is simply run again: it finds the same new products and writes
the same batch.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.operators import crawl as cr
from graphloom.operators import graph as gr
from graphloom.plans.rounds import RoundStore


class GrowingGraph:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._nodes = RoundStore(spark, f"{self.folder}/nodes")
        self._edges = RoundStore(spark, f"{self.folder}/edges")

    def stored(self) -> bool:
        """Whether the folder holds a graph."""
        return self._nodes.last_complete_round() is not None

    def _read(self, store: RoundStore) -> DataFrame:
        last = self._nodes.last_complete_round()
        if last is None:
            raise ValueError(f"no graph is stored in {self.folder}")
        return self.spark.read.parquet(*[store.round_path(t) for t in range(last + 1)])

    @property
    def nodes(self) -> DataFrame:
        """All stored nodes: asin, title, maker, price, rating, raters."""
        return self._read(self._nodes)

    @property
    def edges(self) -> DataFrame:
        """All stored edges: src, dst."""
        return self._read(self._edges)

    def _write_count(self) -> None:
        gr.vertex_count(self.nodes).write.mode("overwrite").parquet(f"{self.folder}/num_vertices")

    def start(self, nodes: DataFrame, edges: DataFrame) -> None:
        """Store the first batch: `nodes` and `edges` as they are, repeats and null destinations included."""
        if self.stored():
            raise ValueError(f"{self.folder} already holds a graph")
        self._edges.save_round(0, edges.select("src", "dst"))
        self._nodes.save_round(0, gr.nodes_from_records(nodes))
        self._write_count()

    def add(self, items: DataFrame, seq: str = "item_seq") -> dict[str, int]:
        """Add the products of `items` that have no node yet; returns the numbers of new nodes and edges.

        A new product is its first priced item by `seq`.  It brings one edge for
        each element of its links that has a node now, itself and other new ones
        included; repeats stay.  Items of known products change nothing, so the
        same items add nothing a second time.
        """
        known = self.nodes.select(F.col("asin").alias("_known")).distinct()
        first = cr.dedup_products(items.select(*gr.NODE_FIELDS, "links", seq), seq=seq)
        new = first.join(known, first["asin"] == known["_known"], "left_anti").persist(StorageLevel.MEMORY_AND_DISK)
        added = {"nodes": new.count(), "edges": 0}
        if added["nodes"]:
            batch = self._nodes.last_complete_round() + 1
            now = known.select(F.col("_known").alias("asin")).union(new.select("asin"))
            added["edges"] = self._edges.save_round(batch, gr.explored_edges(gr.edges_from_records(new), now))["rows"]
            self._nodes.save_round(batch, gr.nodes_from_records(new))
        self._write_count()
        new.unpersist()
        return added
