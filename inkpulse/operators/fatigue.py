"""Fatigue: engagement percentiles, unsubscribe risk and the weekly frequency cap.

risk(s) = min(1, base * exp(slope * max(0, s - 1)) * (2 - q)) is an assumed
rule, not a fitted one; q is the reader's engagement percentile (0.5 when
unknown). A send is allowed when sent < cap and risk(sent + 1) <= threshold.

The cap walks each reader's week by score, and a refusal leaves the count
unchanged. Because risk never falls as s grows (slope >= 0), the walk keeps
exactly the first m sends, where m is the largest s <= cap with
risk(s) <= threshold. The operator uses that closed form: a top-k per
(reader, week) that Spark limits on both sides of the shuffle, so a reader
proposing a huge number of sends still ships at most `cap` rows per task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkpulse.functions.columns import utc_week_start
from inkpulse.functions.ordering import running_totals

UNKNOWN_PERCENTILE = 0.5


@dataclass(frozen=True)
class FatigueRule:
    cap: int = 4
    base: float = 0.002
    slope: float = 0.35
    threshold: float = 0.02

    def __post_init__(self):
        if self.slope < 0 or self.base < 0 or self.cap < 0:
            raise ValueError("cap, base and slope must not be negative")

    def risk(self, sends: Column, percentile: Column) -> Column:
        raw = (
            F.lit(self.base)
            * F.exp(F.lit(self.slope) * F.greatest(F.lit(0), sends - F.lit(1)))
            * (F.lit(2.0) - percentile)
        )
        return F.least(F.lit(1.0), raw)

    def max_sends(self, percentile: Column) -> Column:
        """Largest s <= cap with risk(s) <= threshold (0 if none)."""
        allowed = [
            F.when(self.risk(F.lit(s), percentile) <= F.lit(self.threshold), F.lit(1)).otherwise(0)
            for s in range(1, self.cap + 1)
        ]
        return sum(allowed, F.lit(0)) if allowed else F.lit(0)


def engagement_percentile(stats: DataFrame, prior: float = 10.0) -> DataFrame:
    """Average-rank percentile of the smoothed engagement of each reader.

    percentile = (lower + (equal + 1) / 2) / n. Counts per distinct value and
    their running totals are computed without a single-task window.
    """
    totals = stats.agg(
        (F.sum("clicks") / F.sum("impressions")).alias("r"), F.count(F.lit(1)).alias("n")
    )
    scored = stats.crossJoin(F.broadcast(totals)).select(
        "user_id",
        F.round(
            (F.col("clicks") + F.lit(prior) * F.col("r")) / (F.col("impressions") + F.lit(prior)),
            12,
        ).alias("engagement"),
        "n",
    )
    values = scored.groupBy("engagement").agg(F.count(F.lit(1)).alias("equal"))
    below = running_totals(values, [], ["engagement"], {"lower": F.col("equal")}, inclusive=False)
    return scored.join(below, "engagement").select(
        "user_id",
        "engagement",
        ((F.col("lower") + (F.col("equal") + F.lit(1)) / 2.0) / F.col("n")).alias("percentile"),
    )


def unsubscribe_risk(
    readers: DataFrame, percentiles: DataFrame, rule: FatigueRule = FatigueRule(), max_sends=10
) -> DataFrame:
    spark = readers.sparkSession
    sends = spark.range(1, max_sends + 1).select(F.col("id").cast("int").alias("sends"))
    q = F.coalesce(F.col("percentile"), F.lit(UNKNOWN_PERCENTILE))
    return (
        readers.select("user_id")
        .join(percentiles.select("user_id", "percentile"), "user_id", "left")
        .crossJoin(F.broadcast(sends))
        .select("user_id", "sends", rule.risk(F.col("sends"), q).alias("risk"))
    )


def first_deliveries(requests: DataFrame) -> DataFrame:
    """One row per request_id: its earliest delivery."""
    cols = [c for c in requests.columns if c != "request_id"]
    first = requests.groupBy("request_id").agg(
        F.min_by(F.struct(*cols), F.struct("received_at", *cols)).alias("r")
    )
    return first.select("request_id", *[F.col(f"r.{c}").alias(c) for c in cols])


def _weekly(requests: DataFrame, percentiles: DataFrame) -> DataFrame:
    return (
        first_deliveries(requests)
        .withColumn("week_start", utc_week_start(F.col("event_ts")))
        .join(percentiles.select("user_id", "percentile"), "user_id", "left")
        .withColumn("q", F.coalesce("percentile", F.lit(UNKNOWN_PERCENTILE)))
    )


def frequency_cap(
    requests: DataFrame, percentiles: DataFrame, rule: FatigueRule = FatigueRule()
) -> DataFrame:
    """Kept sends per reader and week, best scores first, with send_rank and risk."""
    weekly = _weekly(requests, percentiles)
    w = Window.partitionBy("user_id", "week_start").orderBy(
        F.col("score").desc_nulls_last(), F.col("request_id")
    )
    ranked = weekly.withColumn("send_rank", F.row_number().over(w)).where(
        F.col("send_rank") <= F.lit(rule.cap)
    )
    kept = ranked.where(F.col("send_rank") <= rule.max_sends(F.col("q")))
    return kept.select(
        "request_id",
        "user_id",
        "week_start",
        "news_id",
        "score",
        F.col("send_rank").cast("int"),
        rule.risk(F.col("send_rank"), F.col("q")).alias("risk"),
    )


def fatigue_report(
    requests: DataFrame, percentiles: DataFrame, rule: FatigueRule = FatigueRule()
) -> DataFrame:
    """Per week: proposed, suppressed, refusals, risk before and after, score kept."""
    weekly = _weekly(requests, percentiles)
    kept = frequency_cap(requests, percentiles, rule).select(
        "request_id", F.lit(True).alias("kept")
    )
    marked = weekly.join(kept, "request_id", "left").withColumn(
        "kept", F.coalesce("kept", F.lit(False))
    )
    per_reader = marked.groupBy("week_start", "user_id").agg(
        F.count(F.lit(1)).alias("proposed"),
        F.count_if("kept").alias("kept_n"),
        F.first("q").alias("q"),
        F.sum(F.coalesce("score", F.lit(0.0))).alias("score_all"),
        F.sum(F.when(F.col("kept"), F.coalesce("score", F.lit(0.0))).otherwise(0.0)).alias(
            "score_kept"
        ),
    )
    refused = F.col("proposed") > F.col("kept_n")
    at_cap = refused & (F.col("kept_n") >= F.lit(rule.cap))
    report = per_reader.groupBy("week_start").agg(
        F.sum("proposed").alias("proposed"),
        F.sum("kept_n").alias("kept"),
        F.count_if(at_cap).alias("readers_at_cap"),
        F.count_if(refused & ~at_cap).alias("readers_over_risk"),
        F.avg(rule.risk(F.col("proposed"), F.col("q"))).alias("mean_risk_before"),
        F.avg(F.when(F.col("kept_n") > 0, rule.risk(F.col("kept_n"), F.col("q")))).alias(
            "mean_risk_after"
        ),
        F.sum("score_all").alias("score_all"),
        F.sum("score_kept").alias("score_kept"),
    )
    return report.select(
        "week_start",
        "proposed",
        (F.col("proposed") - F.col("kept")).alias("suppressed"),
        ((F.col("proposed") - F.col("kept")) / F.col("proposed")).alias("suppression_rate"),
        "readers_at_cap",
        "readers_over_risk",
        "mean_risk_before",
        F.coalesce("mean_risk_after", F.lit(0.0)).alias("mean_risk_after"),
        F.when(F.col("score_all") > 0, F.col("score_kept") / F.col("score_all"))
        .otherwise(F.lit(0.0))
        .alias("score_kept"),
    )
