"""From raw documents to token ids for training, in stages.

Every stage takes (spark, docs, sf_dir) and works on all that the stage before it kept.
Each result is written as Parquet and read again, so a stage that fails can be rerun from
what stands before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkpulse.llm import jaccard, mixing, pieces, queries, suffixes, toxicity
from inkpulse.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the documents that aren't scored as toxic."""
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, sf_dir, docs), queries.TOXIC_SCORE)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each group that shares at least 0.8 of its five-word shingles,
    and documents without an id."""
    copies = jaccard.link_documents(docs, width=5, percent=80).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts strings of 100 bytes that stand earlier in the corpus, and drops documents left empty.

    Where a cut divides a character its remaining bytes go too. Documents without an id stay whole.
    """
    cut = suffixes.remove_repeats(docs, 100, characters=True).select(
        F.struct("doc_id", "n_removed", F.col("kept").alias("text")).alias("cut")
    )
    rest = docs.where("doc_id IS NOT NULL").withColumn("text", F.when(F.col("text").isNotNull(), F.lit("")))
    rows = rest.dropDuplicates(["doc_id"]).select(F.struct("*").alias("row")).join(cut, F.col("row.doc_id") == F.col("cut.doc_id"))
    changed = {"text": F.when(F.col("row.text").isNotNull(), F.col("cut.text"))}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("cut.n_removed") == 0, F.col("row.n_chars")).otherwise(F.length("cut.text"))
    kept = rows.where("cut.n_removed = 0 OR cut.text <> ''")
    return kept.select(*(changed.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns)).union(docs.where("doc_id IS NULL"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes documents as often as the target weights of their sources ask for, and those
    without an id once."""
    known = docs.where("doc_id IS NOT NULL")
    return mixing.draw(known, mixing.mix(known, whole=True)).select(docs.columns).union(docs.where("doc_id IS NULL"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as ids with the bytes that each stands for."""
    return pieces.encode(docs, queries.piece_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated strings", cut_repeats),
    ("source mix", mix_sources),
    ("piece ids", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
