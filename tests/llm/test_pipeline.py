"""Each stage of the corpus pipeline on small tables whose right result is known."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline


@pytest.fixture(scope="module")
def corpus(docs):
    """Documents with an extra column named like one of the stages', a row without an id and a repeated row."""
    lost = docs.where("doc_id = 3").withColumn("doc_id", F.lit(None).cast("long"))
    rows = docs.union(lost).union(docs.where("doc_id = 4"))
    return rows.withColumn("kept", F.lit("k")).withColumn("n_chars", F.length("text"))


def ids(df):
    return sorted((r.doc_id for r in df.select("doc_id").collect()), key=lambda i: (i is None, i))


def test_toxic_documents_go(spark, tmp_path, prose):
    """Made-up insults stand in for toxic words."""
    insults = ["grobnik", "smurtle", "vexpot"]
    rows = [(i, prose(60) + (f" {insults[i % 3]} {insults[i // 3 % 3]}" * 3 if i % 4 == 0 else "")) for i in range(400)]
    docs = spark.createDataFrame([*rows, (None, "harmless"), (900, None)], "doc_id long, text string").withColumn("kept", F.lit(1))
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    kept = pipeline.drop_toxic(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    found = ids(kept)
    clean = {i for i in range(400) if i % 4}
    assert len(clean & set(found)) >= 0.97 * len(clean) and {None, 900} <= set(found)
    assert len(set(range(0, 400, 4)) & set(found)) <= 10


def test_one_of_each_group_of_copies_stays(spark, corpus):
    kept = pipeline.drop_near_copies(spark, corpus, "")
    gone = {31, 32, 33, 54}
    assert kept.columns == corpus.columns
    assert ids(kept) == [i for i in ids(corpus) if i not in gone]


def test_repeated_passages_are_cut(spark, corpus, texts):
    kept = {r.doc_id: r for r in pipeline.cut_repeats(spark, corpus.where("doc_id <> 57 OR doc_id IS NULL"), "").collect()}
    assert kept[40].text == texts[40] and kept[4].text == texts[4] and kept[None].text == texts[3]
    passage = texts[40][len(texts[40]) // 2 - 60 : len(texts[40]) // 2 + 60]
    for i in (41, 42, 43):
        assert passage in texts[i] and passage not in kept[i].text
        assert kept[i].n_chars == len(kept[i].text) and kept[i].kept == "k"
    assert 31 not in kept and kept[30].text == texts[30]
    fewer = pipeline.cut_repeats(spark, corpus.drop("n_chars"), "")
    assert fewer.columns == corpus.drop("n_chars").columns and fewer.count() > 0


def test_the_mix_takes_whole_documents(spark, corpus, texts):
    taken = pipeline.mix_sources(spark, corpus, "")
    assert taken.columns == corpus.columns
    rows = taken.collect()
    assert all(r.text == texts[3 if r.doc_id is None else r.doc_id] for r in rows)
    assert sum(r.doc_id is None for r in rows) == 1
    assert max(sum(r.doc_id == i for r in rows) for i in texts if i != 4) <= 2


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the vocabulary files")
def test_every_row_is_encoded(spark, corpus, texts):
    rows = pipeline.encode_pieces(spark, corpus, "").collect()
    assert len(rows) == corpus.count()
    for row in rows:
        raw = (texts[3 if row.doc_id is None else row.doc_id] or "").encode()
        assert b"".join(raw[a:b] for a, b in zip(row.begins, row.ends)) == raw
