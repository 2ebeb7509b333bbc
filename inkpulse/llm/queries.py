"""The text operators over a data folder, one query each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkpulse.llm import alignment, chunks, entropy, forest, jaccard, mixing, neighbours, phrases, pieces, quality, suffixes, toxicity

#: Documents whose checksum leaves this remainder are never learned from.
HELD_OUT = "crc32(cast(doc_id AS string)) % 4 = 2"
TOXIC_SCORE = 0.3


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(name: str) -> bytes:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def piece_model() -> bytes:
    return vocabulary("piece_bpe_32k.model")


def toxicity_model(spark: SparkSession, folder: str, docs: DataFrame) -> toxicity.Toxicity:
    """What is toxic in some documents, learned from the labels that are not held out."""
    return toxicity.fit_labelled(docs, table(spark, folder, "labels").where(f"NOT ({HELD_OUT})"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity."""
    docs = table(spark, folder, "documents")
    return toxicity.score_documents(docs, toxicity_model(spark, folder, docs)).select(
        "doc_id",
        F.expr(HELD_OUT).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
    )


def repeated_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """The passages of each document that an earlier one has, by content-defined chunks."""
    return chunks.repeated_passages(table(spark, folder, "documents"))


def piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as SentencePiece ids, and decoded again."""
    return pieces.encoded_digests(table(spark, folder, "documents"), piece_model())


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document a mix of sources by target weights takes."""
    return mixing.mix(table(spark, folder, "documents"))


def removed_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 100-byte strings that stand earlier in the corpus."""
    cut = suffixes.remove_repeats(table(spark, folder, "documents"), 100)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How much more every document resembles those labelled as good than all documents."""
    good = table(spark, folder, "labels").where(f"quality = 1 AND NOT ({HELD_OUT})")
    return entropy.score_documents(table(spark, folder, "documents"), good)


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents linked by an overlap of 85 % of their four-word shingles."""
    return jaccard.link_documents(table(spark, folder, "documents"), width=4, percent=85)


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return forest.nearest_neighbours(table(spark, folder, "embeddings"), F.expr("vec_id % 100 = 0"))


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate vectors of each label, with the one of each group to keep."""
    return neighbours.link_vectors(table(spark, folder, "embeddings"), 0.93)


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document."""
    return alignment.score_links(table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"), piece_model())


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words stand together more often than chance."""
    return phrases.find_phrases(table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of every document, and whether it reads as its language does."""
    return quality.judge_documents(table(spark, folder, "documents"))
