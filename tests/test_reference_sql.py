"""Each job against its reference SQL, on the clean and the deliberately dirty tables."""

from __future__ import annotations

import pytest

from inkpulse.operators import engagement_sql as esql
from inkpulse.operators import logs_sql as lsql
from inkpulse.operators import ranking_sql as rsql
from inkpulse.plans import jobs

from .conftest import assert_same_rows, data_dir, duck, rows_of_duck, rows_of_spark

CASES = [
    ("impression_events", lsql.IMPRESSION_EVENTS, ["row_seq", "pos"]),
    ("read_impressions", lsql.READ_IMPRESSIONS, ["row_seq"]),
    ("read_articles", lsql.READ_ARTICLES, ["news_id"]),
    ("article_text", lsql.ARTICLE_TEXT, ["news_id"]),
    ("external_embeddings", lsql.EXTERNAL_EMBEDDINGS, ["news_id"]),
    ("attach_vectors", lsql.ATTACH_VECTORS, ["news_id"]),
    ("reading_history", lsql.READING_HISTORY, ["user_id", "hist_pos"]),
    ("user_profiles", lsql.USER_PROFILES, ["user_id"]),
    ("global_profile", lsql.GLOBAL_PROFILE, None),
    ("resolve_profiles", lsql.RESOLVE_PROFILES, ["user_id"]),
    ("topic_entropy", lsql.TOPIC_ENTROPY, ["user_id"]),
    ("reader_top_desks", lsql.READER_TOP_DESKS, ["user_id", "position"]),
    ("ctr_by_hour", esql.CTR_BY_HOUR, ["hour"]),
    ("user_stats", esql.USER_STATS, ["user_id"]),
    ("user_hour_counts", esql.USER_HOUR_COUNTS, ["user_id", "hour"]),
    ("top_users", esql.TOP_USERS, ["rank"]),
    ("ctr_by_category", esql.CTR_BY_CATEGORY, ["category"]),
    ("article_popularity", esql.ARTICLE_POPULARITY, ["news_id"]),
    ("engagement_summary", esql.ENGAGEMENT_SUMMARY, None),
    ("dataset_summary", esql.DATASET_SUMMARY, None),
    ("global_hour_curve", esql.GLOBAL_HOUR_CURVE, ["hour"]),
    ("user_hour_curve", esql.USER_HOUR_CURVE, ["user_id", "hour"]),
    ("best_send_hour", esql.BEST_SEND_HOUR, ["user_id"]),
    ("send_time_report", esql.SEND_TIME_REPORT, None),
    ("engagement_percentile", esql.ENGAGEMENT_PERCENTILE, ["user_id"]),
    ("unsubscribe_risk", esql.UNSUBSCRIBE_RISK, ["user_id", "sends"]),
    ("frequency_cap", esql.FREQUENCY_CAP, ["request_id"]),
    ("fatigue_report", esql.FATIGUE_REPORT, ["week_start"]),
    ("score_by_content", rsql.SCORE_BY_CONTENT, ["row_seq", "pos"]),
    ("score_by_popularity", rsql.SCORE_BY_POPULARITY, ["row_seq", "pos"]),
    ("evaluable_impressions", rsql.EVALUABLE_IMPRESSIONS, ["row_seq"]),
    ("impression_auc", rsql.IMPRESSION_AUC, ["row_seq"]),
    ("impression_mrr", rsql.IMPRESSION_MRR, ["row_seq"]),
    ("impression_ndcg", rsql.IMPRESSION_NDCG, ["row_seq"]),
    ("ranking_report", rsql.RANKING_REPORT, ["policy"]),
    ("global_auc", rsql.GLOBAL_AUC, None),
    ("precision_at_k", rsql.PRECISION_AT_K, None),
    ("campaign_pool", rsql.CAMPAIGN_POOL, ["rank"]),
    ("desk_representatives", rsql.DESK_REPRESENTATIVES, ["category"]),
    ("cap_training_rows", rsql.CAP_TRAINING_ROWS, ["row_seq"]),
    ("recommend_top_n", rsql.RECOMMEND_TOP_N, ["user_id", "rank"]),
    ("unseen_candidates", rsql.UNSEEN_CANDIDATES, ["user_id", "news_id"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, folder, name, sql, key):
    path = data_dir(folder)
    got = rows_of_spark(getattr(jobs, name)(spark, path))
    want = rows_of_duck(duck(path), sql)
    assert_same_rows(got, want, key)
