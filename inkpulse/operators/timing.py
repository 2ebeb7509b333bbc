"""Send-time model: crowd and per-reader click rate by hour of day.

* `global_hour_curve`: g(h) = (clicks_h + a) / (impressions_h + a / r), r the
  overall rate; an hour with no events gets r; no clicks at all gives a zero
  curve and best hour 12.
* `user_hour_curve`: (clicks_h + s g(h)) / (impressions_h + s) for readers with
  at least `min_events` train events, g(h) for the rest, for all 24 hours.
* `best_send_hour`: earliest maximum of a reader's curve, or the crowd's best
  hour for readers without a personal curve.
* `send_time_report`: observed dev click rate in each reader's hour against
  all other hours (observational, not causal).

The 24-row crowd curve is the only broadcast side, a size fixed by the clock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HOURS = 24
FALLBACK_HOUR = 12


def _hours(spark: SparkSession) -> DataFrame:
    return spark.range(HOURS).select(F.col("id").cast("int").alias("hour"))


def global_hour_curve(hour_counts: DataFrame, alpha: float = 1.0) -> DataFrame:
    """Crowd curve over 0..23 from per-(reader, hour) counts."""
    spark = hour_counts.sparkSession
    per_hour = (
        hour_counts.where(F.col("hour").between(0, HOURS - 1))
        .groupBy("hour")
        .agg(F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"))
    )
    totals = per_hour.agg(
        F.coalesce(F.sum("impressions"), F.lit(0)).alias("tot_n"),
        F.coalesce(F.sum("clicks"), F.lit(0)).alias("tot_c"),
    )
    curve = (
        _hours(spark)
        .join(F.broadcast(per_hour), "hour", "left")
        .crossJoin(F.broadcast(totals))
        .select(
            "hour",
            F.coalesce("impressions", F.lit(0)).cast("long").alias("impressions"),
            F.coalesce("clicks", F.lit(0)).cast("long").alias("clicks"),
            "tot_n",
            "tot_c",
        )
    )
    r = F.col("tot_c") / F.col("tot_n")
    rate = (
        F.when(F.col("tot_c") <= 0, F.lit(0.0))
        .when(F.col("impressions") == 0, r)
        .otherwise((F.col("clicks") + F.lit(alpha)) / (F.col("impressions") + F.lit(alpha) / r))
    )
    curve = curve.withColumn("rate", rate)
    best = curve.agg(
        F.max_by("hour", F.struct(F.round("rate", 12), -F.col("hour"))).alias("argmax"),
        F.max("tot_c").alias("any_clicks"),
    ).select(
        F.when(F.col("any_clicks") > 0, F.col("argmax"))
        .otherwise(F.lit(FALLBACK_HOUR))
        .alias("best_hour")
    )
    return curve.crossJoin(F.broadcast(best)).select(
        "hour",
        "impressions",
        "clicks",
        "rate",
        (F.col("hour") == F.col("best_hour")).alias("is_best"),
    )


def best_hour_of(curve: DataFrame) -> DataFrame:
    """One-row frame holding the crowd curve's best hour."""
    return curve.where("is_best").select(F.col("hour").alias("global_best_hour"))


def user_hour_curve(
    stats: DataFrame,
    hour_counts: DataFrame,
    curve: DataFrame,
    strength: float = 20.0,
    min_events: int = 5,
) -> DataFrame:
    """Every reader of `stats` for all 24 hours, shrunk towards the crowd."""
    g = F.broadcast(curve.select("hour", F.col("rate").alias("g")))
    grid = stats.select("user_id", F.col("impressions").alias("n_user")).crossJoin(g)
    counts = hour_counts.select(
        "user_id", "hour", F.col("impressions").alias("n_h"), F.col("clicks").alias("c_h")
    )
    joined = grid.join(counts, ["user_id", "hour"], "left")
    personal = F.col("n_user") >= F.lit(min_events)
    rate = F.when(
        personal,
        (F.coalesce("c_h", F.lit(0)) + F.lit(strength) * F.col("g"))
        / (F.coalesce("n_h", F.lit(0)) + F.lit(strength)),
    ).otherwise(F.col("g"))
    return joined.select(
        "user_id", F.col("hour").cast("int"), rate.alias("rate"), personal.alias("personalised")
    )


def best_send_hour(readers: DataFrame, user_curve: DataFrame, curve: DataFrame) -> DataFrame:
    """(user_id, send_hour, personalised, global_best_hour) for every reader."""
    personal_best = (
        user_curve.where("personalised")
        .groupBy("user_id")
        .agg(F.max_by("hour", F.struct(F.round("rate", 12), -F.col("hour"))).alias("own_hour"))
    )
    crowd = F.broadcast(best_hour_of(curve))
    return (
        readers.select("user_id")
        .join(personal_best, "user_id", "left")
        .crossJoin(crowd)
        .select(
            "user_id",
            F.coalesce("own_hour", "global_best_hour").cast("int").alias("send_hour"),
            F.col("own_hour").isNotNull().alias("personalised"),
            F.col("global_best_hour").cast("int"),
        )
    )


def send_time_report(dev_events: DataFrame, hours: DataFrame) -> DataFrame:
    """Pooled dev click rate at each reader's send hour against other hours."""
    joined = dev_events.join(hours.select("user_id", "send_hour", "personalised"), "user_id", "left")
    at_best = F.col("hour") == F.col("send_hour")
    agg = joined.agg(
        F.sum(F.when(at_best, F.col("clicked"))).alias("c_best"),
        F.count_if(at_best).alias("n_best"),
        F.sum(F.when(~at_best | F.col("send_hour").isNull(), F.col("clicked"))).alias("c_other"),
        F.count_if(~at_best | F.col("send_hour").isNull()).alias("n_other"),
        F.count_distinct("user_id").alias("readers"),
        F.count_distinct("row_seq").alias("slates"),
        F.count_distinct(F.when(F.col("personalised"), F.col("user_id"))).alias(
            "personalised_readers"
        ),
    )
    best_ctr = F.when(F.col("n_best") > 0, F.col("c_best") / F.col("n_best")).otherwise(0.0)
    other_ctr = F.when(F.col("n_other") > 0, F.col("c_other") / F.col("n_other")).otherwise(0.0)
    out = agg.select(
        best_ctr.alias("best_ctr"),
        other_ctr.alias("other_ctr"),
        "readers",
        "slates",
        "personalised_readers",
    )
    return out.select(
        "best_ctr",
        "other_ctr",
        (F.col("best_ctr") - F.col("other_ctr")).alias("uplift"),
        F.when(
            F.col("other_ctr") != 0, (F.col("best_ctr") - F.col("other_ctr")) / F.col("other_ctr")
        ).alias("relative_uplift"),
        "readers",
        "slates",
        "personalised_readers",
    )
