"""Serving and campaign jobs: recommendations, send plans, stored campaigns, ingest.

Jobs that store tables take a `store_dir`; by default they use a folder
below the session's shared checkpoint folder (`spark.checkpoint.dir`), the
one place every executor can reach.
"""

from __future__ import annotations

import hashlib
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkpulse.functions.columns import hour_parses, tokens
from inkpulse.operators import fatigue, guardrails, logs, propensity
from inkpulse.plans.context import Derived
from inkpulse.session import materialize, store_root
from inkpulse.sources import store
from inkpulse.sources.files import require_files
from inkpulse.sources.tables import read_behaviors_tsv, read_news_tsv, read_table

SHORTLIST = 200
RECOMMEND_SHORTLIST = 400


def default_store(spark: SparkSession, data_dir: str) -> str:
    tag = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]
    return os.path.join(store_root(spark), "inkpulse-store", tag)


def _picks(d: Derived, n: int, readers: DataFrame | None, k: int = 5) -> DataFrame:
    short = guardrails.as_shortlist(d.top_n(n, readers))
    return guardrails.mmr_rerank(short, guardrails.MmrParams(k, 0.7, 2), articles=d.article_vectors)


def recommendations(
    spark: SparkSession, data_dir: str, k: int = 5, diversify: bool = True
) -> DataFrame:
    """Personal picks for every reader of the log, known or not."""
    d = Derived(spark, data_dir)
    if diversify:
        picks = _picks(d, RECOMMEND_SHORTLIST, None, k).select(
            "user_id", "rank", "news_id", F.col("relevance").alias("score")
        )
    else:
        picks = d.top_n(k)
    return (
        picks.join(d.articles.select("news_id", "title", "category"), "news_id", "left")
        .join(d.send_hours.select("user_id", "send_hour"), "user_id", "left")
        .join(d.resolved.select("user_id", "cold"), "user_id", "left")
        .select("user_id", "rank", "news_id", "title", "category", "score", "send_hour", "cold")
    )


def _send_plan(d: Derived, max_users: int | None = None) -> DataFrame:
    readers = d.profiles.select("user_id")
    if max_users:
        readers = readers.orderBy("user_id").limit(max_users)
    who = d.resolved.join(readers, "user_id", "left_semi")
    picks = _picks(d, SHORTLIST, who)
    hours = d.send_hours.select("user_id", "send_hour")
    rows = picks.select("user_id", "rank", "news_id").join(hours, "user_id", "left")
    model = d.click_model("train")
    feats = propensity.click_features(
        rows.withColumn("hour", F.col("send_hour")), d.reader_features, d.article_features, d.desks
    )
    return feats.select(
        "user_id",
        "rank",
        "news_id",
        model.propensity().alias("score"),
        F.col("send_hour").cast("int").alias("send_hour"),
    )


def send_plan(spark: SparkSession, data_dir: str, max_users: int | None = None) -> DataFrame:
    """Diversified picks for every profiled reader, their hour and click score."""
    return _send_plan(Derived(spark, data_dir), max_users)


def campaign(
    spark: SparkSession,
    data_dir: str,
    run_id: str = "campaign-run",
    store_dir: str | None = None,
    rule: fatigue.FatigueRule = fatigue.FatigueRule(),
    d: Derived | None = None,
) -> DataFrame:
    """Send plan, weekly cap, ranks renumbered by score, stored as run `run_id`.

    The cap walks each reader's picks by score (ties by plan rank); the kept
    rows are the prefix of that walk (see `fatigue`). Writing replaces only
    this run, so a rerun after a stop leaves one copy. Proposed and
    suppressed counts are stored beside the run.
    """
    d = d or Derived(spark, data_dir)
    plan = materialize(_send_plan(d), "send_plan")  # its rows are capped, and then counted
    q = d.percentiles.select("user_id", "percentile")
    walked = store.renumber(plan, [F.col("score").desc(), F.col("rank")]).withColumnRenamed(
        "rank", "walk"
    )
    kept = (
        walked.join(q, "user_id", "left")
        .withColumn("q", F.coalesce("percentile", F.lit(fatigue.UNKNOWN_PERCENTILE)))
        .where((F.col("walk") <= rule.cap) & (F.col("walk") <= rule.max_sends(F.col("q"))))
        .select(
            F.lit(run_id).alias("run_id"),
            "user_id",
            F.col("walk").cast("int").alias("rank"),
            "news_id",
            "score",
            "send_hour",
        )
    )
    root = store_dir or default_store(spark, data_dir)
    cs = store.CampaignStore(spark, os.path.join(root, "campaigns"))
    cs.write(kept.drop("run_id"), run_id)
    counts = plan.agg(F.count(F.lit(1)).alias("proposed")).crossJoin(
        cs.read().where(F.col("run_id") == run_id).agg(F.count(F.lit(1)).alias("kept"))
    ).select(
        F.lit(run_id).alias("run_id"),
        "proposed",
        (F.col("proposed") - F.col("kept")).alias("suppressed"),
    )
    counts.write.mode("overwrite").parquet(os.path.join(root, "campaign_counts", f"run_id={run_id}"))
    return cs.read().where(F.col("run_id") == run_id).select(
        "run_id", "user_id", "rank", "news_id", "score", "send_hour"
    )


def _replayed_store(spark, data_dir, store_dir) -> store.CampaignStore:
    root = store_dir or default_store(spark, data_dir)
    return store.CampaignStore(spark, os.path.join(root, "plans"))


def write_campaign(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Apply the logged campaign writes in order; each accepted write replaces its run."""
    plans = read_table(spark, data_dir, "campaign_plans")
    accepted = store.accepted_writes(plans)
    cs = _replayed_store(spark, data_dir, store_dir)
    cs.write(accepted)
    runs = accepted.select("run_id").distinct()
    return cs.read().join(runs, "run_id", "left_semi").select(
        "run_id", "written_at", "user_id", "news_id", F.col("rank").cast("int"), "score", "send_hour"
    )


def read_campaign(
    spark: SparkSession, data_dir: str, run_id: str | None = None, store_dir: str | None = None
) -> DataFrame:
    """Each reader's planned sends of the last written run (or `run_id`)."""
    stored = write_campaign(spark, data_dir, store_dir)
    return store.read_campaign(stored, run_id)


def list_diversity(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    d = Derived(spark, data_dir)
    stored = write_campaign(spark, data_dir, store_dir)
    return guardrails.list_diversity(stored, d.vectors)


def category_spread(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    d = Derived(spark, data_dir)
    stored = write_campaign(spark, data_dir, store_dir)
    return guardrails.category_spread(stored, d.articles)


def validate_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule violations per (table, check), every check listed even at 0."""
    news = read_table(spark, data_dir, "news")
    beh = read_table(spark, data_dir, "behaviors")
    plans = read_table(spark, data_dir, "campaign_plans")
    empty = F.col("news_id").isNull() | (F.col("news_id") == "")
    n = news.agg(
        F.count_if(empty).alias("missing_id"),
        (F.count(F.lit(1)) - F.count_distinct("split", F.coalesce("news_id", F.lit("")))).alias(
            "repeated_id"
        ),
    )
    all_tokens = tokens(F.col("impressions"))
    kept = logs.slate_tokens(F.col("impressions"))
    b = beh.agg(
        F.count_if(F.col("user_id").isNull() | (F.col("user_id") == "")).alias("missing_user"),
        F.count_if(F.col("impression_id").isNull() | (F.col("impression_id") == "")).alias(
            "missing_impression_id"
        ),
        F.count_if(~hour_parses(F.col("time"))).alias("bad_time"),
        F.sum(F.size(all_tokens) - F.size(kept)).alias("bad_token"),
        F.count_if(F.size(kept) == 0).alias("empty_slate"),
    )
    c = plans.agg(
        (F.count(F.lit(1)) - F.count_distinct("run_id", "written_at", "user_id", "rank")).alias(
            "repeated_key"
        ),
        F.count_if(F.col("send_hour").isNull() | ~F.col("send_hour").between(0, 23)).alias(
            "bad_send_hour"
        ),
        F.count_if(
            F.col("user_id").isNull() | F.col("news_id").isNull() | F.col("rank").isNull()
        ).alias("missing_field"),
    )

    def longform(df, table):
        cols = df.columns
        stack = ", ".join(f"'{c}', CAST({c} AS BIGINT)" for c in cols)
        return df.selectExpr(f"stack({len(cols)}, {stack}) AS (check_name, violations)").select(
            F.lit(table).alias("table_name"), "check_name", F.coalesce("violations", F.lit(0)).alias("violations")
        )

    return longform(n, "news").unionByName(longform(b, "behaviors")).unionByName(
        longform(c, "campaign_plans")
    )


def ingest_impression_logs(
    spark: SparkSession,
    data_dir: str,
    splits: list[str] | None = None,
    mode: str = "replace",
    store_dir: str | None = None,
) -> DataFrame:
    """Read and check the raw logs, store events by split, return the stored table.

    The rows written and stored per split are kept beside it; `ingest_counts` reads them.
    """
    read_table(spark, data_dir, "news")
    behaviors = read_table(spark, data_dir, "behaviors")
    if splits is None:
        splits = [r.split for r in behaviors.select("split").distinct().collect()]
    root = store_dir or default_store(spark, data_dir)
    path = os.path.join(root, "events")
    counts = store.write_events(logs.impression_events(behaviors), path, splits, mode)
    counts.write.mode("overwrite").parquet(os.path.join(root, "event_counts"))
    return store.read_events(spark, path).select(*logs.EVENT_COLUMNS)


def ingest_counts(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Rows that the last ingest wrote per split, and that the store then held."""
    return spark.read.parquet(os.path.join(store_dir or default_store(spark, data_dir), "event_counts"))


def write_events(
    spark: SparkSession, data_dir: str, split: str = "dev", mode: str = "replace", store_dir: str | None = None
) -> DataFrame:
    """Store one split of the event table; returns the rows written and then stored."""
    events = logs.impression_events(read_table(spark, data_dir, "behaviors"))
    root = store_dir or default_store(spark, data_dir)
    return store.write_events(events, os.path.join(root, "split_events"), [split], mode)


def ingest_raw_files(spark: SparkSession, folders: dict[str, str], store_dir: str) -> DataFrame:
    """Load tab-separated logs into one event table with article titles and desks.

    `folders` names the folder of each split, which holds `news.tsv` and `behaviors.tsv`
    (files, or folders of part files). Nothing is stored unless all of them exist. The
    table is stored by split; a split loaded again replaces its earlier rows.
    """
    files = {s: (os.path.join(f, "news.tsv"), os.path.join(f, "behaviors.tsv")) for s, f in folders.items()}
    require_files(spark, [path for pair in files.values() for path in pair])
    news = [read_news_tsv(spark, catalogue, split) for split, (catalogue, _) in files.items()]
    articles = logs.read_articles(reduce(DataFrame.union, news)).select("news_id", "title", "category")
    log = reduce(DataFrame.union, [read_behaviors_tsv(spark, lines, split) for split, (_, lines) in files.items()])
    events = logs.impression_events(log).drop("row_seq").join(articles, "news_id", "left")
    path = os.path.join(store_dir, "raw_events")
    store.write_events(events, path, list(folders))
    stored = store.read_events(spark, path).where(F.col("split").isin(list(folders)))
    return stored.select("split", "impression_id", "pos", "user_id", "news_id", "clicked", "hour", "title", "category")


def campaign_emails(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """The last campaign run as emails, one per reader and send hour, stored by hour.

    Planned articles that can't be shown, for want of a catalogue entry, title or link,
    are stored in `quarantined_picks` with the reason.
    """
    root = store_dir or default_store(spark, data_dir)
    picks = read_campaign(spark, data_dir, store_dir=store_dir)
    articles = logs.read_articles(read_table(spark, data_dir, "news")).select("news_id", "title", "url")
    rows = picks.join(articles.withColumn("listed", F.lit(True)), "news_id", "left").withColumn(
        "reason",
        F.when(F.col("listed").isNull(), "not in the catalogue")
        .when(~F.col("title").rlike(r"\S"), "no title")
        .when(~F.col("url").rlike(r"\S"), "no link"),
    )
    rows.where("reason IS NOT NULL").select("run_id", "user_id", "send_hour", "rank", "news_id", "reason").write.mode(
        "overwrite"
    ).parquet(os.path.join(root, "quarantined_picks"))
    once = rows.where("reason IS NULL").groupBy("run_id", "user_id", "send_hour", "news_id", "title", "url").agg(F.min("rank").alias("rank"))
    items = F.array_sort(F.collect_list(F.struct("rank", "news_id", "title", "url")))
    emails = once.groupBy("run_id", "user_id", "send_hour").agg(items.alias("items"))
    path = os.path.join(root, "emails")
    emails.select(
        "run_id", "user_id", "send_hour", F.col("items.news_id").alias("news_ids"),
        F.col("items.title").alias("titles"), F.col("items.url").alias("urls"),
    ).write.mode("overwrite").partitionBy("send_hour").parquet(path)
    schema = "run_id string, user_id string, news_ids array<string>, titles array<string>, urls array<string>, send_hour int"
    return spark.read.schema(schema).parquet(path).select("run_id", "user_id", "send_hour", "news_ids", "titles", "urls")

