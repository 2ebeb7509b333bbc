"""Derived tables of one data folder, built lazily and shared by the jobs.

`Derived` composes logical plans; apart from the click design matrix (see
`click_features`), nothing runs until a job's result is written or collected. Each property is built once per instance so a job that
needs, say, reader profiles in two places plans them once.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkpulse.operators import engagement, logs, profiles, timing
from inkpulse.operators.fatigue import engagement_percentile
from inkpulse.sources.tables import Tables


class Derived:
    def __init__(self, spark: SparkSession, data_dir: str, dim: int = profiles.DIM):
        self.spark = spark
        self.data_dir = data_dir
        self.t = Tables(spark, data_dir)
        self.dim = dim

    def store(self, *names: str) -> None:
        """Writes the named tables once, in this order, for jobs that read them in many places."""
        from inkpulse.session import materialize

        for name in names:
            self.__dict__[name] = materialize(getattr(self, name), name)

    # ------------------------------------------------------------ catalogue
    @cached_property
    def articles(self) -> DataFrame:
        return logs.read_articles(self.t.news)

    @cached_property
    def vectors(self) -> DataFrame:
        return profiles.external_embeddings(self.t.article_vectors, self.articles, self.dim)

    # ------------------------------------------------------------------ log
    @cached_property
    def impressions(self) -> DataFrame:
        return logs.read_impressions(self.t.behaviors)

    @cached_property
    def events(self) -> DataFrame:
        return logs.impression_events(self.t.behaviors)

    @cached_property
    def train(self) -> DataFrame:
        return engagement.train_events(self.events, "train")

    @cached_property
    def dev(self) -> DataFrame:
        return engagement.train_events(self.events, "dev")

    @cached_property
    def readers(self) -> DataFrame:
        """Every distinct reader of the raw log."""
        return self.t.behaviors.select(logs.empty_if_null("user_id").alias("user_id")).distinct()

    @cached_property
    def popularity(self) -> DataFrame:
        return engagement.article_popularity(self.train)

    @cached_property
    def user_stats(self) -> DataFrame:
        return engagement.user_stats_from_hours(self.user_hour_counts)

    @cached_property
    def user_hour_counts(self) -> DataFrame:
        return engagement.user_hour_counts(self.train)

    # ------------------------------------------------------------- profiles
    @cached_property
    def history(self) -> DataFrame:
        return profiles.reading_history(self.impressions, self.events, self.vectors)

    @cached_property
    def profiles(self) -> DataFrame:
        return profiles.user_profiles(self.history, self.vectors, self.dim)

    @cached_property
    def crowd(self) -> DataFrame:
        return profiles.global_profile(self.profiles, self.dim)

    @cached_property
    def resolved(self) -> DataFrame:
        return profiles.resolve_profiles(self.readers, self.profiles, self.crowd, self.dim)

    @cached_property
    def entropy(self) -> DataFrame:
        return profiles.topic_entropy(self.history, self.articles)

    @cached_property
    def history_length(self) -> DataFrame:
        return self.history.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_history"))

    # ------------------------------------------------------------ send time
    @cached_property
    def hour_curve(self) -> DataFrame:
        return timing.global_hour_curve(self.user_hour_counts)

    @cached_property
    def user_curve(self) -> DataFrame:
        return timing.user_hour_curve(self.user_stats, self.user_hour_counts, self.hour_curve)

    @cached_property
    def send_hours(self) -> DataFrame:
        return timing.best_send_hour(self.readers, self.user_curve, self.hour_curve)

    # -------------------------------------------------------------- fatigue
    @cached_property
    def percentiles(self) -> DataFrame:
        return engagement_percentile(self.user_stats)

    # -------------------------------------------------------------- ranking
    @cached_property
    def pool(self) -> DataFrame:
        """Catalogue articles that have a vector."""
        return self.vectors.select("news_id", "vec")

    @cached_property
    def article_vectors(self) -> DataFrame:
        """Vector and desk of every article, for re-ranking."""
        from inkpulse.operators.guardrails import articles_with_vectors

        return articles_with_vectors(self.vectors, self.articles)

    def top_n(self, n: int, readers: DataFrame | None = None, exclude_history: bool = True):
        """Top n unread pool articles per reader (crowd profile for cold readers)."""
        who = self.resolved if readers is None else readers
        vecs = who.select("user_id", F.col("vec_or_global").alias("vec"))
        exclude = self.history.select("user_id", "news_id") if exclude_history else None
        return self.top_for(vecs, n, exclude)

    def top_for(self, vectors: DataFrame, n: int, exclude: DataFrame | None) -> DataFrame:
        """Top n pool articles per (user_id, vec), without the pairs of `exclude`."""
        from inkpulse.operators.ranking import recommend_top_n

        return recommend_top_n(vectors, self.pool, n, exclude)

    @cached_property
    def desks(self) -> list[str]:
        from inkpulse.operators.propensity import desk_levels

        return desk_levels(self.articles)

    @cached_property
    def reader_features(self) -> DataFrame:
        from inkpulse.operators.propensity import reader_features

        return reader_features(self.resolved, self.history_length, self.entropy)

    @cached_property
    def article_features(self) -> DataFrame:
        from inkpulse.operators.propensity import article_features

        return article_features(self.articles, self.vectors, self.popularity)

    @cached_property
    def click_features(self) -> DataFrame:
        """The click design matrix of every logged event, both splits.

        Model fits read its train rows several times and scoring reads its
        dev rows, so it is written once below the checkpoint folder on first
        use instead of being recomputed from the raw log each time.
        """
        from inkpulse.operators.propensity import click_features
        from inkpulse.session import materialize

        return materialize(
            click_features(self.events, self.reader_features, self.article_features, self.desks),
            "click_features",
        )

    def click_model(self, split: str = "train"):
        from inkpulse.operators.propensity import fit_click_logistic

        key = f"_click_model_{split}"
        if key not in self.__dict__:
            rows = self.click_features.where(F.col("split") == split)
            self.__dict__[key] = fit_click_logistic(rows, self.desks)
        return self.__dict__[key]
