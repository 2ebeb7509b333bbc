"""Whole runs: the fitted tables a run saves, its metrics report, and the
batch job that ingests, fits, evaluates, stores and publishes.

A run is named by its UTC start time and a 12-hex hash of its settings, so
two runs with the same settings differ only in time, and the settings of a
stored table can be checked against its name. Everything a run writes lives
below one folder per run, by default under the session's shared checkpoint
folder (`spark.checkpoint.dir`); rerunning a run id replaces its folder.
"""

from __future__ import annotations

import hashlib
import json
import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkpulse.plans import campaigns, jobs
from inkpulse.plans.context import Derived

SEED = 42
DEFAULT_SETTINGS = {
    "seed": SEED,
    "profile_dim": 32,
    "shortlist": campaigns.SHORTLIST,
    "emails_per_send": 5,
    "weekly_cap": 4,
    "ips_clip": 20.0,
    "precision_k": 500,
}

# Metric name prefixes whose value comes from a fitted model's predictions
# of outcomes that were never observed; every other metric is computed from
# logged outcomes (clicks, opens, conversions, rewards).
MODEL_BASED = ("model_policy_value_", "off_policy_dr_")


def settings_hash(settings: dict) -> str:
    """First 12 hex digits of SHA-256 over the settings as sorted JSON."""
    text = json.dumps(settings, sort_keys=True, separators=(",", ":"), default=str)
    return hashlib.sha256(text.encode()).hexdigest()[:12]


def new_run_id(settings: dict | None = None, at: datetime | None = None) -> str:
    """`YYYYmmddTHHMMSSZ-<settings hash>`, the time in UTC."""
    at = (at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    return f"{at.strftime('%Y%m%dT%H%M%SZ')}-{settings_hash(settings or DEFAULT_SETTINGS)}"


def run_root(spark: SparkSession, data_dir: str, store_dir: str | None) -> str:
    return store_dir or campaigns.default_store(spark, data_dir)


#: Tables that most parts of a run start from, each after those that it is made of.
SHARED = ("articles", "vectors", "events", "popularity", "user_hour_counts", "history", "profiles", "resolved")


def shared_tables(spark: SparkSession, data_dir: str) -> Derived:
    """The derived tables of a run. Its parts share them, and with them the click model and its features."""
    d = Derived(spark, data_dir)
    d.store(*SHARED)
    return d


def encoder_name(d: Derived) -> DataFrame:
    """The encoder of the article vectors in use: the most common trimmed
    name, ties by name; "none" when no article has a vector."""
    counts = d.vectors.groupBy("encoder").agg(F.count(F.lit(1)).alias("n"))
    top = counts.agg(F.min_by("encoder", F.struct(-F.col("n"), F.col("encoder"))).alias("encoder"))
    return top.select(F.coalesce("encoder", F.lit("none")).alias("encoder"))


# ------------------------------------------------------------ model tables


def fitted_tables(d: Derived) -> dict[str, DataFrame]:
    """The tables serving jobs need, by name."""
    return {
        "external_embeddings": d.vectors,
        "user_profiles": d.profiles,
        "reading_history": d.history,
        "global_profile": d.crowd,
        "user_hour_curve": d.user_curve,
        "global_hour_curve": d.hour_curve,
        "engagement_percentile": d.percentiles,
        "article_popularity": d.popularity,
        "read_articles": d.articles,
        "fit_click_logistic": d.click_model("train").coefficients,
    }


def save_model_tables(d: Derived, root: str, run_id: str) -> DataFrame:
    """Writes every fitted table of the run as Parquet below
    `<root>/models/run_id=<run_id>/<table>`, plus a one-line JSON record of
    the run (id, seed, encoder, tables), then reloads each table and returns
    (table_name, row_count) counted on the reloaded copy."""
    spark = d.spark
    base = os.path.join(root, "models", f"run_id={run_id}")
    names = []
    for name, df in fitted_tables(d).items():
        df.write.mode("overwrite").parquet(os.path.join(base, name))
        names.append(name)
    meta = encoder_name(d).select(
        F.lit(run_id).alias("run_id"),
        F.lit(SEED).alias("seed"),
        "encoder",
        F.lit(d.data_dir).alias("data_source"),
        F.array(*[F.lit(n) for n in names]).alias("tables"),
        F.current_timestamp().alias("saved_at"),
    )
    meta.coalesce(1).write.mode("overwrite").json(os.path.join(base, "_run"))
    counts = [(n, spark.read.parquet(os.path.join(base, n)).count()) for n in names]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def load_model_tables(spark: SparkSession, root: str, run_id: str) -> dict[str, DataFrame]:
    """The tables saved by `save_model_tables`, by name."""
    base = os.path.join(root, "models", f"run_id={run_id}")
    meta = spark.read.json(os.path.join(base, "_run")).first()
    return {n: spark.read.parquet(os.path.join(base, n)) for n in meta["tables"]}


def model_tables(
    spark: SparkSession, data_dir: str, run_id: str | None = None, store_dir: str | None = None, d: Derived | None = None
) -> DataFrame:
    """Save the fitted tables of a run and report each reloaded table's rows."""
    d = d or shared_tables(spark, data_dir)
    return save_model_tables(d, run_root(spark, data_dir, store_dir), run_id or new_run_id())


# -------------------------------------------------------------- run report


def _long(df: DataFrame, prefix: str, label: str | None, values: list[str]) -> DataFrame:
    """Unpivots numeric `values` to (metric, value); `label` names a column
    whose value joins the metric name (one row per policy or experiment)."""
    name = (
        F.concat_ws("_", F.lit(prefix), F.col(label), F.col("m"))
        if label
        else F.concat_ws("_", F.lit(prefix), F.col("m"))
    )
    ids = [label] if label else []
    cast = df.select(*ids, *[F.col(v).cast("double").alias(v) for v in values])
    return cast.unpivot(ids, values, "m", "value").select(name.alias("metric"), "value")


def run_metrics(spark: SparkSession, data_dir: str, d: Derived | None = None) -> DataFrame:
    """Every metric of a run as (metric, value, basis), basis being
    "logged" or "model"."""
    d = d or shared_tables(spark, data_dir)
    parts = [
        _long(jobs.dataset_summary(spark, data_dir, d=d), "data", None,
              ["train_rows", "dev_rows", "articles", "profiled_readers"]),
        _long(jobs.ranking_report(spark, data_dir, d=d), "ranking", "policy",
              ["evaluated", "auc", "mrr", "ndcg_5", "ndcg_10"]),
        _long(jobs.global_auc(spark, data_dir, d=d), "content", None, ["auc"]),
        _long(jobs.audience_report(spark, data_dir, d=d), "audience", None,
              ["auc", "precision_at_500", "base_rate", "lift"]),
        _long(jobs.send_time_report(spark, data_dir, d=d), "send_time", None,
              ["best_ctr", "other_ctr", "uplift", "relative_uplift", "personalised_readers"]),
        _long(jobs.model_policy_value(spark, data_dir, d=d), "model_policy_value", "policy", ["value"]),
        _long(jobs.off_policy_report(spark, data_dir), "off_policy", "estimator", ["value", "se"]),
        _long(jobs.effective_sample_size(spark, data_dir), "off_policy", None, ["ess"]),
        _long(jobs.ab_test(spark, data_dir), "ab", "experiment",
              ["control_rate", "treatment_rate", "lift", "relative_lift", "p_value", "ci_low", "ci_high"]),
        _long(jobs.uplift_report(spark, data_dir), "uplift", "experiment",
              ["ate", "auuc", "qini", "top_effect", "bottom_effect"]),
        _long(
            jobs.regret_report(spark, data_dir)
            .groupBy("policy")
            .agg(F.max_by(F.struct("cum_regret", "total_reward"), "fraction").alias("r"))
            .select("policy", "r.cum_regret", "r.total_reward"),
            "bandit", "policy", ["cum_regret", "total_reward"],
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    model = F.lit(False)
    for prefix in MODEL_BASED:
        model = model | F.col("metric").startswith(prefix)
    return out.withColumn("basis", F.when(model, "model").otherwise("logged"))


def run_report(
    spark: SparkSession,
    data_dir: str,
    run_id: str | None = None,
    store_dir: str | None = None,
    publish: bool = True,
    d: Derived | None = None,
) -> DataFrame:
    """One record per run: id, seed, encoder, data source, settings and
    every metric with its basis; written as JSON below the run's folder."""
    run_id = run_id or new_run_id()
    d = d or shared_tables(spark, data_dir)
    metrics = run_metrics(spark, data_dir, d).groupBy().agg(
        F.array_sort(F.collect_list(F.struct("metric", "value", "basis"))).alias("metrics")
    )
    record = encoder_name(d).crossJoin(metrics).select(
        F.lit(run_id).alias("run_id"),
        F.lit(SEED).alias("seed"),
        "encoder",
        F.lit(d.data_dir).alias("data_source"),
        F.lit(json.dumps(DEFAULT_SETTINGS, sort_keys=True)).alias("settings"),
        "metrics",
    )
    if not publish:
        return record
    path = os.path.join(run_root(spark, data_dir, store_dir), "reports", f"run_id={run_id}")
    record.coalesce(1).write.mode("overwrite").json(path)
    return spark.read.schema(record.schema).json(path)


# ---------------------------------------------------------- the whole run


def train_and_report(
    spark: SparkSession, data_dir: str, run_id: str | None = None, store_dir: str | None = None
) -> DataFrame:
    """Ingest the logs, fit on train, evaluate on dev, store the campaign and
    the model tables, and publish the run report; returns one summary row.

    Each stage writes its own table below the run's folder, so a rerun of
    the same run id replaces, never duplicates, what an interrupted run left.
    """
    run_id = run_id or new_run_id()
    root = run_root(spark, data_dir, store_dir)
    events = campaigns.ingest_impression_logs(spark, data_dir, store_dir=root)
    n_events = events.count()
    d = shared_tables(spark, data_dir)
    tables = model_tables(spark, data_dir, run_id, root, d)
    n_tables = tables.count()
    plan = campaigns.campaign(spark, data_dir, run_id=run_id, store_dir=root, d=d)
    n_plan = plan.count()
    report = run_report(spark, data_dir, run_id, root, d=d)
    return report.select(
        "run_id",
        "seed",
        "encoder",
        "data_source",
        F.lit(n_events).cast("bigint").alias("events_stored"),
        F.lit(n_tables).cast("bigint").alias("tables_saved"),
        F.lit(n_plan).cast("bigint").alias("campaign_rows"),
        "metrics",
    )

