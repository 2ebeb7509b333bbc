"""Article vectors, reading histories and reader taste profiles.

Vectors are `ARRAY<DOUBLE>` of a fixed width. Cosine is a dot product because
every stored vector is unit length (or zero).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkpulse.functions.columns import all_zero, dot, normalize, strip, sum_vectors, zeros
from inkpulse.functions.ordering import positions

DIM = 32


def external_embeddings(vectors: DataFrame, articles: DataFrame, dim: int = DIM) -> DataFrame:
    """Latest valid vector per catalogue article, cast to double and normalised.

    A row is valid when `vec` is present and exactly `dim` wide. Ids outside
    the catalogue are ignored; the encoder name loses outer white space.
    """
    valid = vectors.where(F.col("vec").isNotNull() & (F.size("vec") == dim))
    latest = valid.groupBy("news_id").agg(
        F.max_by(F.struct("encoder", "vec"), "encoded_at").alias("v")
    )
    catalogue = articles.select("news_id")
    return latest.join(catalogue, "news_id", "left_semi").select(
        "news_id",
        strip(F.col("v.encoder")).alias("encoder"),
        normalize(F.col("v.vec").cast("array<double>")).alias("vec"),
    )


def attach_vectors(ids: DataFrame, vectors: DataFrame, dim: int = DIM) -> DataFrame:
    """Vector and `known` flag per id; unknown ids get zeros."""
    return (
        ids.select("news_id")
        .distinct()
        .join(vectors.select("news_id", F.col("vec").alias("_v")), "news_id", "left")
        .select(
            "news_id",
            F.col("_v").isNotNull().alias("known"),
            F.coalesce("_v", zeros(dim)).alias("vec"),
        )
    )


def reading_history(impressions: DataFrame, events: DataFrame, vectors: DataFrame) -> DataFrame:
    """Ordered multiset of each reader's reads.

    First the history field of the reader's earliest train line (even when
    empty), or of their earliest dev line when they have no train line; then
    their train clicks in (row_seq, pos) order. Dev clicks never count.
    Articles without a vector are dropped and `hist_pos` renumbers from 0.
    Numbering uses the skew-safe running count, since one reader may hold a
    large share of the log.
    """
    first = impressions.groupBy("user_id").agg(
        F.min_by(
            F.struct("history", (F.col("split") == F.lit("train")).alias("has_train")),
            F.struct(
                F.when(F.col("split") == F.lit("train"), F.lit(0)).otherwise(F.lit(1)),
                F.col("row_seq"),
            ),
        ).alias("f")
    )
    logged = first.select(
        "user_id", F.posexplode("f.history").alias("k2", "news_id")
    ).select(
        "user_id",
        F.lit(0).alias("k0"),
        F.lit(-1).cast("long").alias("k1"),
        F.col("k2").cast("int").alias("k2"),
        "news_id",
    )
    clicks = events.where((F.col("split") == F.lit("train")) & (F.col("clicked") == 1)).select(
        "user_id",
        F.lit(1).alias("k0"),
        F.col("row_seq").alias("k1"),
        F.col("pos").alias("k2"),
        "news_id",
    )
    items = logged.unionByName(clicks).join(vectors.select("news_id"), "news_id", "left_semi")
    numbered = positions(items, ["user_id"], ["k0", "k1", "k2"], name="hist_pos", start=0)
    return numbered.select("user_id", F.col("hist_pos").cast("int"), "news_id")


def user_profiles(history: DataFrame, vectors: DataFrame, dim: int = DIM) -> DataFrame:
    """Normalised mean of the vectors of each reader's history items."""
    joined = history.join(vectors.select("news_id", "vec"), "news_id", "inner")
    summed = joined.groupBy("user_id").agg(
        sum_vectors(F.col("vec"), dim).alias("s"), F.count(F.lit(1)).alias("n_items")
    )
    return summed.select("user_id", normalize(F.col("s")).alias("vec"), "n_items")


def global_profile(profiles: DataFrame, dim: int = DIM) -> DataFrame:
    """One row: normalised unweighted mean of all profiles (zeros if none)."""
    agg = profiles.agg(sum_vectors(F.col("vec"), dim).alias("s"), F.count(F.lit(1)).alias("n"))
    return agg.select(
        F.when(F.col("n") > 0, normalize(F.col("s"))).otherwise(zeros(dim)).alias("vec"),
        F.col("n").alias("n_profiles"),
    )


def resolve_profiles(
    readers: DataFrame, profiles: DataFrame, crowd: DataFrame, dim: int = DIM
) -> DataFrame:
    """Per reader: cold flag, own vector (zeros if cold), vector or crowd fallback."""
    joined = (
        readers.select("user_id")
        .distinct()
        .join(profiles.select("user_id", F.col("vec").alias("_p")), "user_id", "left")
        .crossJoin(F.broadcast(crowd.select(F.col("vec").alias("_g"))))
    )
    cold = F.col("_p").isNull() | all_zero(F.col("_p"))
    return joined.select(
        "user_id",
        cold.alias("cold"),
        F.when(cold, zeros(dim)).otherwise(F.col("_p")).alias("vec"),
        F.when(cold, F.col("_g")).otherwise(F.col("_p")).alias("vec_or_global"),
    )


def desk_counts(history: DataFrame, articles: DataFrame) -> DataFrame:
    """(user_id, category, items, first_pos) over history items in the catalogue."""
    return (
        history.join(articles.select("news_id", "category"), "news_id", "inner")
        .groupBy("user_id", "category")
        .agg(F.count(F.lit(1)).alias("items"), F.min("hist_pos").alias("first_pos"))
    )


def topic_entropy(history: DataFrame, articles: DataFrame) -> DataFrame:
    """-sum p ln(p + 1e-12) over desk shares; 0 when nothing is counted."""
    counts = desk_counts(history, articles)
    per_reader = counts.groupBy("user_id").agg(
        F.collect_list("items").alias("c"), F.sum("items").alias("total")
    )
    ent = F.aggregate(
        "c",
        F.lit(0.0),
        lambda acc, x: acc
        - (x / F.col("total")) * F.log(x / F.col("total") + F.lit(1e-12)),
    )
    readers = history.select("user_id").distinct()
    return readers.join(per_reader.select("user_id", ent.alias("entropy")), "user_id", "left").select(
        "user_id", F.coalesce("entropy", F.lit(0.0)).alias("entropy")
    )


def reader_top_desks(history: DataFrame, articles: DataFrame, k: int = 5) -> DataFrame:
    """The k desks with most history items; the desk met first wins a tie."""
    from pyspark.sql import Window

    counts = desk_counts(history, articles)
    w = Window.partitionBy("user_id").orderBy(F.col("items").desc(), F.col("first_pos"))
    return (
        counts.withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= k)
        .select("user_id", F.col("position").cast("int"), "category", "items")
    )


def cosine(a: F.Column, b: F.Column) -> F.Column:
    return dot(a, b)
