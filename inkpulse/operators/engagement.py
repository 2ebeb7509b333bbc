"""Rollups of the event table: click rates by hour, reader, desk and article.

Each one is a grouped aggregate with partial (map-side) aggregation, so a
hot reader or article never lands whole in one task. The desk rollup sums
per article before joining the catalogue, which Catalyst would not do on
its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def train_events(events: DataFrame, split: str = "train") -> DataFrame:
    return events.where(F.col("split") == F.lit(split))


def _counts():
    return [
        F.count(F.lit(1)).alias("impressions"),
        F.sum("clicked").cast("long").alias("clicks"),
    ]


def ctr_by_hour(events: DataFrame) -> DataFrame:
    """impressions, clicks, ctr per observed hour."""
    return (
        events.groupBy("hour")
        .agg(*_counts())
        .withColumn("ctr", F.col("clicks") / F.col("impressions"))
    )


def user_stats(events: DataFrame) -> DataFrame:
    return events.groupBy("user_id").agg(*_counts())


def user_hour_counts(events: DataFrame) -> DataFrame:
    return events.groupBy("user_id", "hour").agg(*_counts())


def user_stats_from_hours(hour_counts: DataFrame) -> DataFrame:
    """`user_stats` rolled up from `user_hour_counts`: counts add up over
    hours, so a job that needs both scans and shuffles the events once."""
    return hour_counts.groupBy("user_id").agg(
        F.sum("impressions").cast("long").alias("impressions"),
        F.sum("clicks").cast("long").alias("clicks"),
    )


def top_users(events: DataFrame, min_impressions: int = 5, limit: int = 20) -> DataFrame:
    """Readers with enough events by clicks, then ctr, descending; the first `limit`.

    `limit` is the report's size; the sort runs as a top-k (`TakeOrderedAndProject`).
    """
    stats = (
        user_stats(events)
        .where(F.col("impressions") >= min_impressions)
        .withColumn("ctr", F.col("clicks") / F.col("impressions"))
    )
    top = stats.orderBy(F.col("clicks").desc(), F.col("ctr").desc(), F.col("user_id")).limit(limit)
    w = Window.orderBy(F.col("clicks").desc(), F.col("ctr").desc(), F.col("user_id"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "user_id",
        "impressions",
        "clicks",
        "ctr",
    )


def article_counts(events: DataFrame) -> DataFrame:
    return events.groupBy("news_id").agg(*_counts())


def ctr_by_category(events: DataFrame, articles: DataFrame) -> DataFrame:
    """Per desk, for articles found in the catalogue; ranked by impressions.

    The result has one row per desk, so the final numbering is a window over
    a small table.
    """
    per_article = article_counts(events)
    desks = per_article.join(articles.select("news_id", "category"), "news_id", "inner")
    per_desk = (
        desks.groupBy("category")
        .agg(F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"))
        .withColumn("ctr", F.col("clicks") / F.col("impressions"))
    )
    w = Window.orderBy(F.col("impressions").desc(), F.col("category"))
    return per_desk.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "category",
        "impressions",
        "clicks",
        "ctr",
    )


def article_popularity(events: DataFrame, prior_clicks: float = 1.0, prior_n: float = 10.0):
    """(clicks + 1) / (impressions + 10) for every article shown."""
    return article_counts(events).withColumn(
        "popularity",
        (F.col("clicks") + F.lit(prior_clicks)) / (F.col("impressions") + F.lit(prior_n)),
    )


def engagement_summary(
    events: DataFrame, by_hour: DataFrame, by_category: DataFrame, leaders: DataFrame
) -> DataFrame:
    """Peak hour and rate, total events, leading desks and readers in one row."""
    peak = by_hour.agg(
        F.max_by(F.struct("hour", "ctr"), F.struct("ctr", -F.col("hour"))).alias("p")
    ).select(F.col("p.hour").alias("peak_hour"), F.col("p.ctr").alias("peak_ctr"))
    total = events.agg(F.count(F.lit(1)).alias("train_events"))
    desks = by_category.where(F.col("rank") <= 10).agg(
        F.array_sort(F.collect_list(F.struct("rank", "category"))).alias("d")
    ).select(F.transform("d", lambda x: x["category"]).alias("top_desks"))
    readers = leaders.agg(F.array_sort(F.collect_list(F.struct("rank", "user_id"))).alias("r")).select(
        F.transform("r", lambda x: x["user_id"]).alias("top_readers")
    )
    return (
        peak.crossJoin(total)
        .crossJoin(desks)
        .crossJoin(readers)
        .select(
            F.col("peak_hour").cast("int"),
            "peak_ctr",
            "train_events",
            F.coalesce("top_desks", F.array().cast("array<string>")).alias("top_desks"),
            F.coalesce("top_readers", F.array().cast("array<string>")).alias("top_readers"),
        )
    )
