"""Parsing the raw catalogue and impression log.

* `read_articles`: one row per article id; a train row beats a dev row, then
  the earliest source line wins. Every field comes from that one row.
* `read_impressions`: one row per log line with at least one valid slate
  token: hour, ordered history list and slate of (news_id, clicked).
* `impression_events`: one row per valid slate token.
* `article_text`: title, a full stop and the abstract, outer space stripped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkpulse.functions.columns import (
    SLATE_TOKEN_PATTERN,
    empty_if_null,
    parse_hour,
    strip,
    tokens,
)
from inkpulse.sources.tables import NEWS_TEXT_COLUMNS

EVENT_COLUMNS = [
    "row_seq",
    "pos",
    "split",
    "impression_id",
    "user_id",
    "news_id",
    "clicked",
    "hour",
]


def split_rank(split_col):
    """Train rows come before every other split in "first row" rules."""
    return F.when(split_col == F.lit("train"), F.lit(0)).otherwise(F.lit(1))


def read_articles(news: DataFrame) -> DataFrame:
    """Clean catalogue: the winning row per exact `news_id`.

    `min_by` over (split rank, row_seq) is a plain aggregate, so it combines
    map-side and a much-repeated id costs nothing extra. `dropDuplicates`
    would keep an arbitrary row instead. The key is unique per line, so one
    `min_by` per column picks the same line for every column; kept as
    separate aggregates, a job that needs only some columns reads only those
    from the scan.
    """
    fields = [c for c in NEWS_TEXT_COLUMNS if c != "news_id"]
    cleaned = news.select(
        empty_if_null("news_id").alias("news_id"),
        F.col("split"),
        F.col("row_seq"),
        *[empty_if_null(c).alias(c) for c in fields],
    )
    key = F.struct(split_rank(F.col("split")), F.col("row_seq"))
    return cleaned.groupBy("news_id").agg(
        *[F.min_by(c, key).alias(c) for c in ["split", *fields]]
    )


def article_order(news: DataFrame) -> DataFrame:
    """(news_id, catalogue order key) of each article's winning row."""
    cleaned = news.select(
        empty_if_null("news_id").alias("news_id"),
        F.struct(split_rank(F.col("split")).alias("s"), F.col("row_seq").alias("r")).alias("k"),
    )
    return cleaned.groupBy("news_id").agg(F.min("k").alias("catalogue_order"))


def slate_tokens(raw: F.Column) -> F.Column:
    """Valid `ID-0`/`ID-1` tokens of a slate string as (news_id, clicked)."""
    kept = F.filter(tokens(raw), lambda t: t.rlike(SLATE_TOKEN_PATTERN))
    return F.transform(
        kept,
        lambda t: F.struct(
            F.regexp_extract(t, SLATE_TOKEN_PATTERN, 1).alias("news_id"),
            F.regexp_extract(t, SLATE_TOKEN_PATTERN, 2).cast("int").alias("clicked"),
        ),
    )


def parse_lines(behaviors: DataFrame) -> DataFrame:
    """Every log line with hour, history and slate, empty slates included."""
    return behaviors.select(
        "row_seq",
        "split",
        empty_if_null("impression_id").alias("impression_id"),
        empty_if_null("user_id").alias("user_id"),
        parse_hour(F.col("time")).alias("hour"),
        tokens(F.col("history")).alias("history"),
        slate_tokens(F.col("impressions")).alias("slate"),
    )


def read_impressions(behaviors: DataFrame) -> DataFrame:
    """Log lines that keep at least one slate token."""
    return parse_lines(behaviors).where(F.size("slate") > 0)


def impression_events(behaviors: DataFrame) -> DataFrame:
    """One event per valid candidate: (row_seq, pos) is the key."""
    lines = behaviors.select(
        "row_seq",
        "split",
        empty_if_null("impression_id").alias("impression_id"),
        empty_if_null("user_id").alias("user_id"),
        parse_hour(F.col("time")).alias("hour"),
        slate_tokens(F.col("impressions")).alias("slate"),
    )
    exploded = lines.select(
        "row_seq",
        "split",
        "impression_id",
        "user_id",
        "hour",
        F.posexplode("slate").alias("pos", "t"),
    )
    return exploded.select(
        "row_seq",
        F.col("pos").cast("int").alias("pos"),
        "split",
        "impression_id",
        "user_id",
        F.col("t.news_id").alias("news_id"),
        F.col("t.clicked").alias("clicked"),
        "hour",
    )


def article_text(articles: DataFrame) -> DataFrame:
    """`title + ". " + abstract` with outer white space removed."""
    return articles.select(
        "news_id",
        strip(F.concat(empty_if_null("title"), F.lit(". "), empty_if_null("abstract"))).alias(
            "text"
        ),
    )
