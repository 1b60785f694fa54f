"""From raw documents to tokenized training text, stage by stage.

Every stage takes null texts as empty ones, null and repeated doc_ids as they
come, and an empty table, which gives an empty one.  Columns beside doc_id, text
and source pass through unchanged, whatever their names, as far as the last stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.llm import exact_dedup, mixing, near_dedup, piece_bpe, queries, toxicity
from graphloom.llm.rows import packed
from graphloom.llm.scratch import Scratch


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the lexicon learned from the folder's labels does not call toxic.

    Empty texts stay, and so does every row of a repeated one.
    """
    rows = packed(docs).select("row", "row.text")
    scored = toxicity.toxicity(rows, queries.learned_lexicon(spark, sf_dir))
    return scored.where(F.col("toxicity_score") < queries.TOXIC_FROM).select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each distinct text, that of the largest doc_id; a null one ranks lowest.

    All empty texts are copies of each other.
    """
    return exact_dedup.without_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each group of near-duplicates; texts without words are in no group and stay."""
    return near_dedup.without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sources in their target proportions; a document may come twice, and a null source is one of its own."""
    return mixing.mixed(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, n_tokens and ids of every document, repeated ones too; an empty text has no ids."""
    return piece_bpe.encode_documents(docs, queries.tokenizer_file()).drop("decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_duplicates),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage is stored before the next one reads it."""
    scratch = Scratch(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        docs = scratch.save(f"stage-{k}", stage(spark, docs, sf_dir))
        if k:
            scratch.drop(f"stage-{k - 1}")
    return docs
