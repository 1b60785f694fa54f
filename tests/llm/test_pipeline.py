"""The corpus pipeline over small invented documents with odd rows among them."""

import os
import random
from collections import Counter

import corpus_pipeline
import sentencepiece
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component string, key int, kept boolean"


def _folder(spark, path, docs, labels):
    spark.createDataFrame([(*d, "en", "ab"[k % 2], None, "clash", 1, None) for k, d in enumerate(docs)], SCHEMA).write.parquet(
        f"{path}/documents.parquet"
    )
    spark.createDataFrame(labels, "doc_id long, toxic int, quality int").write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_each_stage_takes_effect(spark, tmp_path):
    r = random.Random(8)
    plain = [f"{a}{b}{c}" for a in "ba ce di fo gu".split() for b in "la me to vi".split() for c in "ns rk pt".split()]
    docs, labels = [], []
    for i in range(400):  # a made-up insult marks the toxic ones
        words = r.choices(plain, k=50)
        if i % 4 == 0:
            words[r.randrange(25)] = words[25 + r.randrange(25)] = "blorgen"
        docs.append((i, " ".join(words)))
        labels.append((i, int(i % 4 == 0), 1))
    clean = docs[1][1]
    docs += [(500, clean), (501, clean.upper()), (502, clean + " end"), (503, None), (504, ""), (505, "short text")]
    folder = _folder(spark, tmp_path / "tables", docs, labels)

    state = spark.read.parquet(f"{folder}/documents.parquet")
    ids = {}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, state, folder)
        if name != corpus_pipeline.STAGES[-1][0]:
            assert result.columns == state.columns
        result.write.parquet(str(tmp_path / name))
        state = spark.read.parquet(str(tmp_path / name))
        ids[name] = {row.doc_id for row in state.select("doc_id").collect()}
    toxic = {i for i in range(400) if i % 4 == 0}
    everything = {d[0] for d in docs}
    assert len(ids["toxicity"] & toxic) <= 5 and len((everything - toxic) - ids["toxicity"]) <= 5
    family = {1, 500, 501, 502}
    assert ids["exact dedup"] & family == {501, 502}
    assert len(ids["near dedup"] & family) == 1
    assert ids["exact dedup"] - ids["near dedup"] <= family
    assert ids["source mix"] <= ids["near dedup"] and ids["tokens"] == ids["source mix"]
    model = sentencepiece.SentencePieceProcessor(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = dict(docs)
    for row in state.limit(20).collect():
        assert row.n_tokens == len(model.encode(texts[row.doc_id] or ""))


def test_no_documents(spark, tmp_path):
    assert corpus_pipeline.run(spark, _folder(spark, tmp_path / "tables", [], [])).count() == 0


def test_odd_rows_and_any_column_names(spark, tmp_path):
    """Rows without an id, a repeated id with two texts, and columns whose names need care."""
    r = random.Random(9)
    text = lambda: " ".join("".join(r.choices("abcdefghij", k=6)) for _ in range(40))
    docs = [(None, text()), (None, text()), (7, text()), (7, text()), (8, None), (9, text() * 200)]
    docs += [docs[2], (None, docs[0][1])]
    folder = _folder(spark, tmp_path / "tables", docs, [(7, 0, 1)])
    state = spark.read.parquet(f"{folder}/documents.parquet")
    for k, name in enumerate(["a.b", "toxicity_score", "row", "time", "q"]):
        state = state.withColumn(name, F.lit(k))
    columns = state.columns
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, state, folder).write.parquet(str(tmp_path / name))
        state = spark.read.parquet(str(tmp_path / name))
        if name in ("exact dedup", "near dedup"):
            assert Counter(t for (t,) in state.select("text").collect()) == Counter({t for _, t in docs})
        if name != "tokens":
            assert state.columns == columns and {row["toxicity_score"] for row in state.collect()} <= {1}
