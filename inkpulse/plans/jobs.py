"""One job per question, each a function of (spark, data_dir) returning a DataFrame.

`data_dir` is a folder holding one Parquet file per input table
(`news.parquet`, `behaviors.parquet`, ...). Jobs only plan; the caller
decides whether to show, write or collect the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkpulse.operators import (
    bandits,
    engagement,
    experiments,
    fatigue,
    guardrails,
    logs,
    offpolicy,
    profiles,
    propensity,
    ranking,
    timing,
)
from inkpulse.plans.context import Derived


# ------------------------------------------------------------- parsing


def read_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean catalogue, one row per article id, train rows winning."""
    return Derived(spark, data_dir).articles


def read_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed log lines: hour, history list and slate."""
    return Derived(spark, data_dir).impressions


def impression_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One event per valid slate candidate."""
    return Derived(spark, data_dir).events


def article_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text each article is encoded from."""
    return logs.article_text(Derived(spark, data_dir).articles)


# ------------------------------------------------------------- vectors


def external_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checked, normalised outside-encoder vectors per catalogue article."""
    return Derived(spark, data_dir).vectors


def attach_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vector and known flag for every article id of the event log."""
    d = Derived(spark, data_dir)
    return profiles.attach_vectors(d.events, d.vectors, d.dim)


def reading_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return Derived(spark, data_dir).history


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return Derived(spark, data_dir).profiles


def global_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return Derived(spark, data_dir).crowd


def resolve_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return Derived(spark, data_dir).resolved


def topic_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    return Derived(spark, data_dir).entropy


def reader_top_desks(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Derived(spark, data_dir)
    return profiles.reader_top_desks(d.history, d.articles)


# ------------------------------------------------------------- rollups


def ctr_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.ctr_by_hour(Derived(spark, data_dir).train)


def user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return Derived(spark, data_dir).user_stats


def user_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Derived(spark, data_dir).user_hour_counts


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.top_users(Derived(spark, data_dir).train)


def ctr_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Derived(spark, data_dir)
    return engagement.ctr_by_category(d.train, d.articles)


def engagement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Derived(spark, data_dir)
    return engagement.engagement_summary(
        d.train,
        engagement.ctr_by_hour(d.train),
        engagement.ctr_by_category(d.train, d.articles),
        engagement.top_users(d.train, limit=10),
    )


def article_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return Derived(spark, data_dir).popularity


def dataset_summary(spark: SparkSession, data_dir: str, d: Derived | None = None) -> DataFrame:
    """Raw impression rows per split, catalogue articles and profiled readers."""
    d = d or Derived(spark, data_dir)
    rows = d.t.behaviors.agg(
        F.count_if(F.col("split") == "train").alias("train_rows"),
        F.count_if(F.col("split") == "dev").alias("dev_rows"),
    )
    arts = d.articles.agg(F.count(F.lit(1)).alias("articles"))
    readers = d.profiles.agg(F.count(F.lit(1)).alias("profiled_readers"))
    return rows.crossJoin(arts).crossJoin(readers)


# ----------------------------------------------------------- send time


def global_hour_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return Derived(spark, data_dir).hour_curve


def user_hour_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return Derived(spark, data_dir).user_curve


def best_send_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return Derived(spark, data_dir).send_hours


def send_time_report(spark: SparkSession, data_dir: str, d: Derived | None = None) -> DataFrame:
    d = d or Derived(spark, data_dir)
    return timing.send_time_report(d.dev, d.send_hours)


# -------------------------------------------------------------- fatigue


def engagement_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    return Derived(spark, data_dir).percentiles


def unsubscribe_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Derived(spark, data_dir)
    return fatigue.unsubscribe_risk(d.readers, d.percentiles)


def frequency_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Derived(spark, data_dir)
    return fatigue.frequency_cap(d.t.send_requests, d.percentiles)


def fatigue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Derived(spark, data_dir)
    return fatigue.fatigue_report(d.t.send_requests, d.percentiles)


# -------------------------------------------------------------- ranking

SHORTLIST = 200
RECOMMEND_SHORTLIST = 400
CAMPAIGN = "morning_brief"


def unseen_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (profiled reader, encodable article) pair the reader has not read."""
    d = Derived(spark, data_dir)
    return ranking.unseen_candidates(d.profiles.select("user_id"), d.pool, d.history)


def recommend_top_n(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Each reader's n unread catalogue articles closest to their taste."""
    return Derived(spark, data_dir).top_n(n)


def score_by_content(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Derived(spark, data_dir)
    return ranking.score_by_content(d.dev, d.resolved, d.vectors)


def score_by_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Derived(spark, data_dir)
    return ranking.score_by_popularity(d.dev, d.popularity)


def _dev_slates(d: Derived) -> DataFrame:
    return ranking.evaluable_impressions(d.impressions.where(F.col("split") == "dev"))


def evaluable_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dev_slates(Derived(spark, data_dir))


def _content_metrics(spark, data_dir):
    d = Derived(spark, data_dir)
    scored = ranking.score_by_content(d.dev, d.resolved, d.vectors)
    return ranking.slate_metrics(scored, _dev_slates(d))


def impression_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return _content_metrics(spark, data_dir).select("row_seq", "auc")


def impression_mrr(spark: SparkSession, data_dir: str) -> DataFrame:
    return _content_metrics(spark, data_dir).select("row_seq", "mrr")


def impression_ndcg(spark: SparkSession, data_dir: str) -> DataFrame:
    return _content_metrics(spark, data_dir).select("row_seq", "ndcg_5", "ndcg_10")


def ranking_report(spark: SparkSession, data_dir: str, d: Derived | None = None) -> DataFrame:
    """Content ranker against the popularity baseline on evaluable dev slates."""
    d = d or Derived(spark, data_dir)
    dev_lines = d.impressions.where(F.col("split") == "dev")
    slates = ranking.evaluable_impressions(dev_lines)
    clicks = F.aggregate("slate", F.lit(0), lambda acc, t: acc + t["clicked"])
    skipped = dev_lines.agg(
        F.count_if(~((clicks > 0) & (clicks < F.size("slate")))).alias("skipped")
    )
    policies = {
        "content": ranking.score_by_content(d.dev, d.resolved, d.vectors),
        "popularity": ranking.score_by_popularity(d.dev, d.popularity),
    }
    return ranking.ranking_report(policies, slates, skipped)


def global_auc(spark: SparkSession, data_dir: str, d: Derived | None = None) -> DataFrame:
    d = d or Derived(spark, data_dir)
    return ranking.global_auc(ranking.score_by_content(d.dev, d.resolved, d.vectors))


def precision_at_k(spark: SparkSession, data_dir: str, k: int = 500) -> DataFrame:
    d = Derived(spark, data_dir)
    return ranking.precision_at_k(ranking.score_by_content(d.dev, d.resolved, d.vectors), k)


def campaign_pool(spark: SparkSession, data_dir: str, size: int = 500) -> DataFrame:
    d = Derived(spark, data_dir)
    return ranking.campaign_pool(d.popularity, d.vectors, size)


def desk_representatives(spark: SparkSession, data_dir: str, n_arms: int = 12) -> DataFrame:
    d = Derived(spark, data_dir)
    return ranking.desk_representatives(
        d.articles, logs.article_order(d.t.news), d.popularity, n_arms
    )


def cap_training_rows(spark: SparkSession, data_dir: str, cap: int = 300_000) -> DataFrame:
    d = Derived(spark, data_dir)
    return ranking.cap_training_rows(d.impressions.where(F.col("split") == "train"), cap)


# ----------------------------------------------------------- propensity


def click_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Design matrix of the click model for every logged event."""
    return Derived(spark, data_dir).click_features.select(
        "row_seq",
        "pos",
        "split",
        "clicked",
        "cosine",
        "log_history",
        "entropy",
        "hour",
        "popularity",
        "desk_onehot",
    )


def fit_click_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficient table of the class-balanced logistic click model."""
    return Derived(spark, data_dir).click_model("train").coefficients


def fit_click_gbdt(spark: SparkSession, data_dir: str, rounds: int = 200) -> DataFrame:
    """Boosted-tree click model; returns its feature importances."""
    d = Derived(spark, data_dir)
    rows = d.click_features.where(F.col("split") == "train")
    model, names = propensity.fit_click_gbdt(rows, d.desks, rounds=rounds)
    imp = model.featureImportances.toArray().tolist()
    return spark.createDataFrame(
        list(zip(names, [float(x) for x in imp])), "feature string, importance double"
    ).withColumn("trees", F.lit(model.getNumTrees))


def score_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Derived(spark, data_dir)
    model = d.click_model("train")
    dev = d.click_features.where(F.col("split") == "dev")
    return dev.select("row_seq", "pos", "clicked", model.propensity().alias("propensity"))


def audience_report(spark: SparkSession, data_dir: str, k: int = 500, d: Derived | None = None) -> DataFrame:
    """Pooled AUC, precision of the top k events, base rate and lift on dev."""
    d = d or Derived(spark, data_dir)
    model = d.click_model("train")
    dev = d.click_features.where(F.col("split") == "dev").select(
        "row_seq", "pos", "clicked", model.propensity().alias("score")
    )
    auc = ranking.global_auc(dev).select("auc")
    prec = ranking.precision_at_k(dev, k).select(
        F.col("precision").alias(f"precision_at_{k}"), "base_rate", "lift"
    )
    n_train = d.train.agg(F.count(F.lit(1)).alias("n_train_rows"))
    n_eval = dev.agg(F.count(F.lit(1)).alias("n_eval_rows"))
    return auc.crossJoin(prec).crossJoin(n_train).crossJoin(n_eval)


def _augmented_audience(d: Derived, pool: DataFrame, k: int) -> DataFrame:
    """Top k profiled readers per pool article by the logistic click model.

    The logit splits into (coefficient of cosine) * u.v plus a reader part
    plus an article part, so with augmented vectors [u, 1, r] and
    [c v, a, 1] it is one dot product and the blocked top-N applies.
    """
    model = d.click_model("train")
    coef = {r["feature"]: r for r in model.coefficients.collect()}

    def term(name, col):
        r = coef[name]
        return F.lit(r["coefficient"]) * (col - F.lit(r["mean"])) / F.lit(r["scale"])

    c_cos = coef["cosine"]["coefficient"] / coef["cosine"]["scale"]
    hours = d.send_hours.select("user_id", "send_hour")
    readers = (
        d.profiles.select("user_id")
        .join(d.reader_features, "user_id", "left")
        .join(hours, "user_id", "left")
        .withColumn("send_hour", F.coalesce("send_hour", F.lit(12)))
    )
    reader_part = (
        term("log_history", F.col("log_history"))
        + term("entropy", F.col("entropy"))
        + term("hour", F.col("send_hour").cast("double"))
        - F.lit(c_cos * coef["cosine"]["mean"])
    )
    uvec = F.when(F.col("cold"), F.transform("uvec", lambda x: x * 0.0)).otherwise(F.col("uvec"))
    items = readers.select(
        F.col("user_id").alias("cid"),
        F.concat(uvec, F.array(F.lit(1.0), reader_part)).alias("vec"),
    )
    arts = pool.select("news_id").join(d.article_features, "news_id", "left")
    onehot = sum(
        (
            term(f"desk={desk}", F.when(F.col("category") == desk, 1.0).otherwise(0.0))
            for desk in d.desks
        ),
        F.lit(0.0),
    )
    article_part = (
        F.lit(coef["intercept"]["coefficient"]) + term("popularity", F.col("popularity")) + onehot
    )
    queries = arts.select(
        F.col("news_id").alias("qid"),
        F.concat(
            F.transform("avec", lambda x: x * F.lit(c_cos)), F.array(article_part, F.lit(1.0))
        ).alias("vec"),
    )
    top = ranking.top_matches(queries, items, k)
    return top.select(
        F.col("qid").alias("news_id"),
        "rank",
        F.col("cid").alias("user_id"),
        (F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("score")))).alias("propensity"),
    ).join(hours, "user_id", "left").withColumn("send_hour", F.coalesce("send_hour", F.lit(12)))


def build_audience(spark: SparkSession, data_dir: str, k: int = 500) -> DataFrame:
    """For each pool article, the k readers most likely to click at their hour."""
    d = Derived(spark, data_dir)
    pool = ranking.campaign_pool(d.popularity, d.vectors, 500)
    top = _augmented_audience(d, pool, k)
    return top.join(d.articles.select("news_id", "title", "category"), "news_id", "left").select(
        "news_id", "rank", "user_id", "propensity", F.col("send_hour").cast("int"), "title", "category"
    )


# ----------------------------------------------------------- guardrails


def _shortlist(d: Derived, n: int = SHORTLIST, readers: DataFrame | None = None) -> DataFrame:
    return guardrails.as_shortlist(d.top_n(n, readers))


def _pins(d: Derived, campaign: str, k: int = 5) -> DataFrame:
    return guardrails.pins_with_vectors(
        guardrails.campaign_pins(d.t.desk_rules, campaign, k), d.vectors, d.articles
    )


def editorial_boost(spark: SparkSession, data_dir: str, campaign: str = CAMPAIGN) -> DataFrame:
    d = Derived(spark, data_dir)
    boosts = guardrails.latest_boosts(d.t.desk_rules, campaign)
    return guardrails.editorial_boost(d.top_n(SHORTLIST), boosts).select(
        "user_id", "rank", "news_id", "score", "boost", "boosted"
    )


def mmr_rerank(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Derived(spark, data_dir)
    out = guardrails.mmr_rerank(_shortlist(d), guardrails.MmrParams(5, 0.7, None), articles=d.article_vectors)
    return out.select("user_id", "rank", "news_id", "relevance", "mmr_score")


def mmr_desk_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Derived(spark, data_dir)
    out = guardrails.mmr_rerank(_shortlist(d), guardrails.MmrParams(5, 0.7, 2), articles=d.article_vectors)
    return out.select("user_id", "rank", "news_id", "relevance", "mmr_score")


def mmr_pins(spark: SparkSession, data_dir: str, campaign: str = CAMPAIGN) -> DataFrame:
    d = Derived(spark, data_dir)
    return guardrails.mmr_rerank(
        _shortlist(d), guardrails.MmrParams(5, 0.7, 2), pins=_pins(d, campaign), articles=d.article_vectors
    )


def guardrail_report(spark: SparkSession, data_dir: str, campaign: str = CAMPAIGN) -> DataFrame:
    """Guarded editorial send against the plain top 5, per reader."""
    d = Derived(spark, data_dir)
    top = d.top_n(SHORTLIST)
    boosts = guardrails.latest_boosts(d.t.desk_rules, campaign)
    boosted = guardrails.editorial_boost(top, boosts).withColumnRenamed("score", "cosine")
    short = guardrails.as_shortlist(boosted, relevance="boosted")
    guarded = guardrails.mmr_rerank(short, guardrails.MmrParams(5, 0.7, 2), pins=_pins(d, campaign), articles=d.article_vectors)
    plain = top.where(F.col("rank") <= 5)
    keys = ["user_id"]
    g_div = guardrails.list_diversity(guarded, d.vectors, keys).select(
        "user_id", F.col("diversity").alias("guarded_diversity")
    )
    p_div = guardrails.list_diversity(plain, d.vectors, keys).select(
        "user_id", F.col("diversity").alias("plain_diversity")
    )
    g_desk = guardrails.category_spread(guarded, d.articles, keys).withColumnRenamed(
        "desks", "guarded_desks"
    )
    p_desk = guardrails.category_spread(plain, d.articles, keys).withColumnRenamed(
        "desks", "plain_desks"
    )
    reader_vec = d.resolved.select("user_id", F.col("vec_or_global").alias("u"))
    g_rel = (
        guarded.join(d.vectors.select("news_id", "vec"), "news_id", "left")
        .join(reader_vec, "user_id", "left")
        .groupBy("user_id")
        .agg(
            F.sum(
                F.when(F.col("vec").isNull(), F.lit(0.0)).otherwise(
                    profiles.cosine(F.col("u"), F.col("vec"))
                )
            ).alias("g_sum")
        )
    )
    p_rel = plain.groupBy("user_id").agg(F.sum("score").alias("p_sum"))
    return (
        p_div.join(g_div, "user_id", "full")
        .join(g_desk, "user_id", "full")
        .join(p_desk, "user_id", "full")
        .join(g_rel, "user_id", "full")
        .join(p_rel, "user_id", "full")
        .select(
            "user_id",
            F.coalesce("guarded_diversity", F.lit(0.0)).alias("guarded_diversity"),
            F.coalesce("plain_diversity", F.lit(0.0)).alias("plain_diversity"),
            F.coalesce("guarded_desks", F.lit(0)).cast("long").alias("guarded_desks"),
            F.coalesce("plain_desks", F.lit(0)).cast("long").alias("plain_desks"),
            F.when(F.coalesce("p_sum", F.lit(0.0)) > 0, F.coalesce("g_sum", F.lit(0.0)) / F.col("p_sum"))
            .otherwise(F.lit(1.0))
            .alias("relevance_retained"),
        )
    )


# ---------------------------------------------------------- experiments


def _trial(d: Derived, need_score: bool = False) -> DataFrame:
    return experiments.trial_rows(d.t.trial_outcomes, need_score)


def ab_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-proportion z-test of conversion per experiment."""
    return experiments.ab_test(_trial(Derived(spark, data_dir)))


def average_treatment_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiments.average_treatment_effect(_trial(Derived(spark, data_dir)))


def uplift_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiments.uplift_curve(_trial(Derived(spark, data_dir), True))


def auuc(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiments.auuc(_trial(Derived(spark, data_dir), True))


def qini(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiments.qini(_trial(Derived(spark, data_dir), True))


def uplift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiments.uplift_report(_trial(Derived(spark, data_dir), True))


def uplift_scores(spark: SparkSession, data_dir: str, rounds: int = 150) -> DataFrame:
    """T-learner uplift per subject from boosted models fitted per experiment arm."""
    return experiments.uplift_scores(_trial(Derived(spark, data_dir)), rounds=rounds)


def assign_arms(spark: SparkSession, data_dir: str, per_arm: int = 2000, seed: int = 42):
    return experiments.assign_arms(Derived(spark, data_dir).profiles, per_arm, seed)


def _policy_sends(d: Derived, arms: DataFrame, emails: int) -> DataFrame:
    """Control: top pool articles at the crowd's hour; treatment: personal picks."""
    pool = ranking.campaign_pool(d.popularity, d.vectors, 500).where(F.col("rank") <= emails)
    hours = d.send_hours.select("user_id", "send_hour", "global_best_hour")
    control = (
        arms.where(F.col("arm") == "control")
        .crossJoin(F.broadcast(pool.select("rank", "news_id")))
        .join(hours, "user_id", "left")
        .select("user_id", "arm", "rank", "news_id", F.col("global_best_hour").alias("send_hour"))
    )
    treated = arms.where(F.col("arm") == "treatment")
    picks = d.top_n(emails, d.resolved.join(treated.select("user_id"), "user_id", "left_semi"))
    treatment = (
        picks.join(treated, "user_id")
        .join(hours, "user_id", "left")
        .select("user_id", "arm", "rank", "news_id", "send_hour")
    )
    return control.unionByName(treatment)


def experiment_sends(spark: SparkSession, data_dir: str, emails: int = 3) -> DataFrame:
    """The emails each experiment arm receives."""
    d = Derived(spark, data_dir)
    arms = experiments.assign_arms(d.profiles, 2000, 42)
    return _policy_sends(d, arms, emails).select(
        "user_id", "arm", F.col("rank").cast("int"), "news_id", F.col("send_hour").cast("int")
    )


def model_policy_value(spark: SparkSession, data_dir: str, emails: int = 3, d: Derived | None = None) -> DataFrame:
    """Expected click rate of the popularity and personal policies under a dev-fitted model."""
    d = d or Derived(spark, data_dir)
    model = d.click_model("dev")
    readers = d.profiles.select("user_id")
    arms = readers.select("user_id", F.lit("control").alias("arm")).unionByName(
        readers.select("user_id", F.lit("treatment").alias("arm"))
    )
    sends = _policy_sends(d, arms, emails).withColumn(
        "policy", F.when(F.col("arm") == "control", "popularity").otherwise("personal")
    )
    rows = propensity.click_features(
        sends.withColumnRenamed("send_hour", "hour"), d.reader_features, d.article_features, d.desks
    )
    return rows.groupBy("policy").agg(
        F.count(F.lit(1)).alias("sends"), F.avg(model.propensity()).alias("value")
    )


# ------------------------------------------------------------ off-policy


def _log(d: Derived) -> DataFrame:
    return offpolicy.log_rows(d.t.decisions)


def importance_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return offpolicy.importance_weights(_log(Derived(spark, data_dir)))


def ips(spark: SparkSession, data_dir: str) -> DataFrame:
    return offpolicy.ips(_log(Derived(spark, data_dir)))


def snips(spark: SparkSession, data_dir: str) -> DataFrame:
    return offpolicy.snips(_log(Derived(spark, data_dir)))


def doubly_robust(spark: SparkSession, data_dir: str) -> DataFrame:
    return offpolicy.doubly_robust(_log(Derived(spark, data_dir)))


def effective_sample_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return offpolicy.effective_sample_size(_log(Derived(spark, data_dir)))


def off_policy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return offpolicy.off_policy_report(_log(Derived(spark, data_dir)))


def logging_policy(spark: SparkSession, data_dir: str, epsilon: float = 0.15) -> DataFrame:
    d = Derived(spark, data_dir)
    return offpolicy.logging_policy(d.t.decisions, d.popularity, epsilon)


def target_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Derived(spark, data_dir)
    return offpolicy.target_policy(d.t.decisions, d.resolved, d.vectors)


def reward_features(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Derived(spark, data_dir)
    return offpolicy.reward_features(d.t.decisions, d.resolved, d.vectors, d.history_length)


def reward_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge reward model; predictions for the logged and the target action."""
    d = Derived(spark, data_dir)
    rows = _log(d).select("decision_id", "r")
    logged = offpolicy.reward_features(d.t.decisions, d.resolved, d.vectors, d.history_length)
    train = rows.join(logged, "decision_id")
    b0, beta = offpolicy.fit_ridge(train, offpolicy.REWARD_FEATURES, "r", 1.0)
    target = offpolicy.target_policy(d.t.decisions, d.resolved, d.vectors)
    with_target = d.t.decisions.dropDuplicates(["decision_id"]).join(
        target.select("decision_id", "target_news_id"), "decision_id"
    )
    target_cos = offpolicy.reward_features(
        with_target, d.resolved, d.vectors, d.history_length, article_col="target_news_id"
    ).select("decision_id", F.col("cosine").alias("target_cosine"))
    j = train.join(target_cos, "decision_id", "left")
    feats = [F.col(f) for f in offpolicy.REWARD_FEATURES]
    tfeats = [F.col("target_cosine")] + feats[1:]

    def clip01(c):
        return F.least(F.lit(1.0), F.greatest(F.lit(0.0), c))

    return j.select(
        "decision_id",
        clip01(offpolicy.predict(b0, beta, feats)).alias("q_logged"),
        clip01(offpolicy.predict(b0, beta, tfeats)).alias("q_target"),
    )


# --------------------------------------------------------------- bandits


def _rounds(d: Derived) -> DataFrame:
    return bandits.valid_rounds(d.t.bandit_rounds)


def arm_posteriors(spark: SparkSession, data_dir: str) -> DataFrame:
    return bandits.arm_posteriors(_rounds(Derived(spark, data_dir)))


def thompson_assign(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    r = _rounds(Derived(spark, data_dir))
    return bandits.thompson_assign(bandits.latest_contexts(r), bandits.arm_posteriors(r), seed)


def epsilon_greedy_assign(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    r = _rounds(Derived(spark, data_dir))
    return bandits.epsilon_greedy_assign(bandits.latest_contexts(r), bandits.arm_sums(r), 0.1, seed)


def best_static_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    return bandits.best_static_arm(_rounds(Derived(spark, data_dir)))


def regret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return bandits.regret_report(_rounds(Derived(spark, data_dir)))


def bandit_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    return bandits.bandit_contexts(Derived(spark, data_dir).profiles)
