"""The corpus operators applied to whole stored tables: each takes the session and a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.llm import (
    exact_dedup,
    lexical_search,
    mixing,
    near_dedup,
    page_text,
    piece_bpe,
    resampling,
    sharding,
    target_sampling,
    toxicity,
    vector_dedup,
    warc,
    word_bpe,
)

SHARDS = 24
TOXIC_FROM = 0.7


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Training shards of nearly equal bytes, equal texts together."""
    shards = sharding.shard_documents(table(spark, folder, "documents"), SHARDS)
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every stored page, free of its surroundings."""
    pages = page_text.extract_main_text(table(spark, folder, "pages"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that read most like those labelled good, as many as the labels let expect."""
    labels = table(spark, folder, "labels").where(~_held_out())
    share = labels.agg(F.avg(F.col("quality").cast("double"))).first()[0]
    drawn = resampling.resample(
        table(spark, folder, "documents"), labels.where("quality = 1"), 1.0 if share is None else share
    )
    return drawn.select("doc_id", "importance", "draw", F.lit(True).alias("kept"))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of stored vectors that point almost the same way."""
    return vector_dedup.near_duplicate_vectors(table(spark, folder, "embeddings"), similarity=0.9)


def tokenizer_file(name: str = "piece_bpe_32k.model") -> str:
    """A tokenizer file, the SentencePiece model by default, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the decoded texts."""
    tokens = piece_bpe.encode_documents(table(spark, folder, "documents"), tokenizer_file())
    return tokens.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stands for each distinct text."""
    groups = exact_dedup.exact_duplicates(table(spark, folder, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def _held_out() -> F.Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def learned_lexicon(spark: SparkSession, folder: str) -> toxicity.Lexicon:
    """The toxicity lexicon of the stored labels; a third of the documents never teaches it."""
    return toxicity.learn_lexicon(
        table(spark, folder, "documents"), table(spark, folder, "labels").where(~_held_out())
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, and whether it was held out from learning."""
    scored = toxicity.toxicity(
        table(spark, folder, "documents").select("doc_id", "text"), learned_lexicon(spark, folder)
    )
    return scored.select(
        "doc_id",
        _held_out().alias("held_out"),
        F.col("toxicity_score").alias("score"),
        (F.col("toxicity_score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def page_archive_records(spark: SparkSession, folder: str) -> DataFrame:
    """What WARC archives of the stored pages hold when they are read back."""
    pages = warc.archived_pages(table(spark, folder, "pages"))
    return pages.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a training mix takes from each document."""
    queue = mixing.fair_queue(table(spark, folder, "documents"), weights=(3, 1, 2), share=1.5)
    taken = (F.col("size") * F.col("turns")).cast("long").alias("taken")
    return queue.select("doc_id", "size", "source_size", "target", taken, "source")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most of their five-word shingles."""
    groups = near_dedup.near_duplicates(table(spark, folder, "documents"), similarity=0.75)
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def document_word_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Word-end BPE token counts of all documents, with digests of their ids and of the decoded texts."""
    tokens = word_bpe.encode_documents(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return tokens.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best, to see where test passages stand in the corpus."""
    return lexical_search.search(table(spark, folder, "documents"), table(spark, folder, "benchmark"), k=50)


def benchmark_like_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A twentieth of the documents, drawn for reading like the benchmark texts."""
    return target_sampling.draw(table(spark, folder, "documents"), table(spark, folder, "benchmark"), percent=5)
