"""Ranked search of all documents for stored queries, by dense matrix products.

The vocabulary is compact: only the queries' own terms have numbers.  Spark cuts
the documents into tiles.  In each tile, a matrix of query weights times a matrix
of term impacts gives the scores of all queries for all its documents at once.
Weights and impacts are whole numbers and a product covers a bounded number of
terms, so that every partial sum stays below 2**53 and is exact in float64.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphloom.llm.scratch import Scratch
from graphloom.llm.text import plain_terms

#: Queries that one pass over the documents answers, and the characters of their texts; the last one may exceed them.
QUERIES_AT_ONCE = 1_024
QUERY_CHARS = 4_000_000
#: Documents and terms in one matrix product.
TILE_DOCS = 1_024
TILE_TERMS = 4_096
#: Impacts stay below a million, weights below 2**16, and TILE_TERMS products of them below 2**53.
IMPACT = 1_000_000_000


def query_blocks(queries: DataFrame) -> Iterator[list[tuple[object, set[bytes]]]]:
    """The distinct rows of `queries` (item_id, text) as (item_id, terms), in blocks of bounded size."""
    block, chars = [], 0
    rows = queries.select("item_id", F.col("text").cast("binary").alias("text")).distinct()
    for row in rows.toLocalIterator():
        terms = set(plain_terms(row["text"]))
        if not terms:
            continue
        block.append((row["item_id"], terms))
        chars += len(row["text"])
        if len(block) == QUERIES_AT_ONCE or chars >= QUERY_CHARS:
            yield block
            block, chars = [], 0
    if block:
        yield block


def _postings(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(doc_id, n, terms, counts): each text's number of terms, and how often it holds those of the vocabulary."""

    def count(batches):
        number = vocabulary.get
        for batch in batches:
            sizes, terms, counts, ends = [], [], [], [0]
            for text in batch.column("text"):
                words = plain_terms(text.as_py())
                held = Counter(map(number, words))
                held.pop(None, None)
                sizes.append(len(words))
                terms += held.keys()
                counts += held.values()
                ends.append(len(terms))
            ends = pa.array(ends, pa.int32())
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "n": pa.array(sizes, pa.int64()),
                    "terms": pa.ListArray.from_arrays(ends, pa.array(terms, pa.int32())),
                    "counts": pa.ListArray.from_arrays(ends, pa.array(counts, pa.int64())),
                }
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<long>")


class Best:
    """The k highest scores of each query so far; of equal scores the smaller doc_id stays, null last."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool)) for _ in range(queries)]
        #: The least score that can still enter.
        self.least = np.ones(queries, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray, no_id: np.ndarray) -> None:
        """Take in a tile's scores (query, document)."""
        enters = scores >= self.least[:, None]
        for q in np.flatnonzero(enters.any(axis=1)).tolist():
            new = np.flatnonzero(enters[q])
            score, doc, missing = (
                np.concatenate(pair)
                for pair in zip(self.found[q], (scores[q, new], ids[new], no_id[new]), strict=True)
            )
            first = np.lexsort((doc, missing, -score))[: self.k]
            self.found[q] = score[first], doc[first], missing[first]
            if len(first) == self.k:
                self.least[q] = score[first[-1]]

    def rows(self) -> pa.RecordBatch:
        score, doc, missing = (np.concatenate(part) for part in zip(*self.found, strict=True))
        query = np.repeat(np.arange(len(self.found)), [len(f[0]) for f in self.found])
        return pa.record_batch(
            {
                "query": pa.array(query, pa.int32()),
                "doc_id": pa.array(doc, pa.int64(), mask=missing),
                "score": pa.array(score, pa.int64()),
            }
        )


def tile_scores(
    weights: list[tuple[np.ndarray, np.ndarray, np.ndarray]], tile_terms: int, queries: int,
    terms: np.ndarray, docs: np.ndarray, impacts: np.ndarray, n_docs: int,
) -> np.ndarray:
    """Scores (query, document) of one tile of documents, summed over the vocabulary's tiles.

    `weights` holds for each tile of the vocabulary its cells (query, term within
    the tile, weight); `terms`, `docs` and `impacts` are the documents' cells.
    """
    scores = np.zeros((queries, n_docs), np.int64)
    tile_of = terms // tile_terms
    for tile, (query, term, weight) in enumerate(weights):
        here = np.flatnonzero(tile_of == tile)
        used, place = np.unique(terms[here] - tile * tile_terms, return_inverse=True)
        if not len(used):
            continue
        left = np.zeros((queries, tile_terms))
        left[query, term] = weight
        right = np.zeros((len(used), n_docs))
        right[place, docs[here]] = impacts[here]
        scores += (left[:, used] @ right).astype(np.int64)
    return scores


def _search_block(docs: DataFrame, block: list[tuple[object, set[bytes]]], k: int, scratch: Scratch, name: str) -> DataFrame:
    """(query, rank, doc_id, score) for the queries of one block, numbered by their place in it."""
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*(terms for _, terms in block))))}
    postings = scratch.save(f"postings-{name}", _postings(docs, vocabulary))
    total = postings.where("n > 0").agg(F.count(F.lit(1)).alias("docs"), F.sum("n").alias("terms")).first()
    n_docs, n_terms = total["docs"], total["terms"] or 1
    holders = np.zeros(len(vocabulary), np.int64)
    for row in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[row["term"]] = row["count"]  # one row per term of the vocabulary
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in holders], np.float64)
    cells = np.array([(q, vocabulary[t]) for q, (_, terms) in enumerate(block) for t in sorted(terms)], np.int64)
    weights, tile_docs, tile_terms = [], TILE_DOCS, TILE_TERMS
    for start in range(0, len(vocabulary), tile_terms):
        here = cells[(cells[:, 1] >= start) & (cells[:, 1] < start + tile_terms)]
        weights.append((here[:, 0], here[:, 1] - start, weight[here[:, 1]]))
    queries = len(block)

    def search(batches):
        best = Best(queries, k)
        for batch in batches:
            for start in range(0, batch.num_rows, tile_docs):
                part = batch.slice(start, tile_docs)
                held = part.column("terms").value_lengths().to_numpy(zero_copy_only=False)
                row = np.repeat(np.arange(part.num_rows), held)
                size = part.column("n").to_numpy()[row]
                often = part.column("counts").flatten().to_numpy()
                length = 100 - 50 + (50 * size * n_docs) // n_terms
                impacts = (IMPACT * often) // (1000 * often + 20 * length)
                ids = part.column("doc_id")
                terms = part.column("terms").flatten().to_numpy()
                scores = tile_scores(weights, tile_terms, queries, terms, row, impacts, part.num_rows)
                best.add(scores, ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False))
        yield best.rows()

    found = postings.mapInArrow(search, "query int, doc_id long, score long")
    order = [F.desc("score"), F.col("doc_id").asc_nulls_last()]
    # Each task returns its own best; groups of tasks are merged before all of a query's rows meet.
    found = found.withColumn("group", F.spark_partition_id() % 64)
    for keys in (["query", "group"], ["query"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= k)
    found = scratch.save(f"found-{name}", found.select("query", "rank", "doc_id", "score"))
    scratch.drop(f"postings-{name}")
    return found


def search(docs: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """The `k` highest-scoring rows of `docs` (doc_id, text) for each row of `queries` (item_id, text).

    Returns item_id, rank (from 1), doc_id and score (above 0); of equal scores
    the smaller doc_id comes first, rows without one last.  Rare terms weigh
    more, and repeats and long documents count less.  A query's terms count once
    each.  Null and empty texts match nothing; repeated rows of `docs` are ranked
    each, equal rows of `queries` once, and different texts under one item_id
    each have their own ranking.  Empty tables give no rows, and other columns
    are ignored.  Each block of queries takes one pass over the documents.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "lexical-search")
    item = queries.schema["item_id"].dataType.simpleString()
    answer = spark.createDataFrame([], f"item_id {item}, rank int, doc_id long, score long")
    for number, block in enumerate(query_blocks(queries)):
        found = _search_block(docs, block, k, scratch, str(number))
        names = spark.createDataFrame([(q, i) for q, (i, _) in enumerate(block)], f"query int, item_id {item}")
        answer = answer.union(found.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    return answer
