"""Explicit schemas and readers for the input tables.

Raw catalogue and impression lines are read with all-string schemas (plus the
source line order `row_seq`), so nothing is inferred. Parquet inputs are read
with the same schemas; a missing required column is an error before any work
starts. Headerless TSV files (the published news-log layout) have their own
readers that produce the same columns.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NEWS_TEXT_COLUMNS = [
    "news_id",
    "category",
    "subcategory",
    "title",
    "abstract",
    "url",
    "title_entities",
    "abstract_entities",
]
BEHAVIOR_TEXT_COLUMNS = ["impression_id", "user_id", "time", "history", "impressions"]

NEWS_SCHEMA = T.StructType(
    [T.StructField("row_seq", T.LongType()), T.StructField("split", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in NEWS_TEXT_COLUMNS]
)
BEHAVIORS_SCHEMA = T.StructType(
    [T.StructField("row_seq", T.LongType()), T.StructField("split", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in BEHAVIOR_TEXT_COLUMNS]
)

REQUIRED_COLUMNS = {
    "news": ["row_seq", "split", "news_id", "category", "title", "abstract"],
    "behaviors": ["row_seq", "split", "impression_id", "user_id", "time", "history", "impressions"],
    "article_vectors": ["news_id", "encoder", "encoded_at", "vec"],
    "send_requests": ["request_id", "event_ts", "received_at", "user_id", "news_id", "score"],
    "decisions": [
        "decision_id",
        "ts",
        "user_id",
        "candidates",
        "chosen",
        "logging_prob",
        "reward",
        "target_probs",
        "reward_hat",
    ],
    "bandit_rounds": ["round_id", "ts", "policy", "user_id", "context", "arm", "reward"],
    "trial_outcomes": [
        "subject_id",
        "experiment",
        "user_id",
        "arm",
        "features",
        "model_score",
        "converted",
    ],
    "campaign_plans": ["run_id", "written_at", "user_id", "news_id", "rank", "score", "send_hour"],
    "desk_rules": ["rule_id", "campaign", "news_id", "kind", "pin_order", "boost", "created_at"],
}

EXPLICIT_SCHEMAS = {"news": NEWS_SCHEMA, "behaviors": BEHAVIORS_SCHEMA}


class MissingColumnError(ValueError):
    """A required input column is absent."""


def require_columns(df: DataFrame, name: str, required: list[str] | None = None) -> DataFrame:
    need = required if required is not None else REQUIRED_COLUMNS.get(name, [])
    missing = [c for c in need if c not in df.columns]
    if missing:
        raise MissingColumnError(f"table {name!r} lacks required columns {missing}")
    return df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, checking its required columns.

    The raw text tables are read with their explicit all-string schemas.
    """
    path = os.path.join(data_dir, f"{name}.parquet")
    if name in EXPLICIT_SCHEMAS:
        schema = EXPLICIT_SCHEMAS[name]
        found = spark.read.parquet(path)
        require_columns(found, name)
        return spark.read.schema(schema).parquet(path)
    return require_columns(spark.read.parquet(path), name)


def _read_tsv(spark: SparkSession, path: str, split: str, columns: list[str]) -> DataFrame:
    """Lines without a header cut at tabs alone: quotes, backslashes and outer spaces are
    text, and fields missing at a line's end are empty."""
    fields = F.split("value", "\t", -1)
    raw = spark.read.option("lineSep", "\n").text(path)
    return _tag_lines(raw, split, columns, [F.get(fields, F.lit(i)) for i in range(len(columns))])


def read_news_tsv(spark: SparkSession, path: str, split: str) -> DataFrame:
    """A catalogue file of 8 columns."""
    return _read_tsv(spark, path, split, NEWS_TEXT_COLUMNS)


def read_behaviors_tsv(spark: SparkSession, path: str, split: str) -> DataFrame:
    """An impression log of 5 columns."""
    return _read_tsv(spark, path, split, BEHAVIOR_TEXT_COLUMNS)


def _tag_lines(raw: DataFrame, split: str, columns: list[str], values: list) -> DataFrame:
    """Add `split` and a source-order `row_seq` (0, 1, ...) over file and position.

    The order key is (file, block start, position in the task's stream), taken
    at the scan before any shuffle, so "first row wins" rules stay defined.
    """
    from inkpulse.functions.ordering import positions

    meta = raw.select(
        *[F.coalesce(v, F.lit("")).alias(c) for c, v in zip(columns, values)],
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_line"),
    )
    numbered = positions(meta, [], ["_file", "_block", "_line"], name="row_seq", start=0)
    return numbered.select(
        F.col("row_seq").cast("long"), F.lit(split).alias("split"), *columns
    )


@dataclass
class Tables:
    """Lazy readers for the tables of one data folder."""

    spark: SparkSession
    data_dir: str
    _cache: dict = field(default_factory=dict)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "data_dir"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]
