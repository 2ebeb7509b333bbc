"""Reference SQL (DuckDB dialect) for content ranking and slate metrics."""

from inkpulse.operators.engagement_sql import TRAIN_CTES
from inkpulse.operators.logs_sql import PROFILES_CTES

SCORED_CTES = (
    PROFILES_CTES
    + """,
train AS (SELECT * FROM events WHERE split = 'train'),
popularity AS (
  SELECT news_id, (sum(clicked) + 1) / (count(*) + 10) AS popularity FROM train GROUP BY news_id
),
dev AS (SELECT * FROM events WHERE split = 'dev'),
content AS (
  SELECT e.row_seq, e.pos, e.user_id, e.news_id, e.clicked,
         CASE WHEN r.cold OR v.vec IS NULL OR r.vec IS NULL THEN 0.0
              ELSE list_dot_product(r.vec, v.vec) END AS score
  FROM dev e LEFT JOIN resolved r USING (user_id) LEFT JOIN vectors v USING (news_id)
),
pop_scored AS (
  SELECT e.row_seq, e.pos, e.user_id, e.news_id, e.clicked, coalesce(p.popularity, 0.0) AS score
  FROM dev e LEFT JOIN popularity p USING (news_id)
),
dev_slates AS (
  SELECT row_seq, len(slate)::INTEGER AS n_candidates,
         list_sum(list_transform(slate, lambda t: t.clicked))::INTEGER AS n_clicks
  FROM impressions WHERE split = 'dev'
),
evaluable AS (
  SELECT s.row_seq, s.n_candidates, s.n_clicks,
         (SELECT count(*) FROM dev_slates x WHERE x.row_seq < s.row_seq
            AND NOT (x.n_clicks > 0 AND x.n_clicks < x.n_candidates)) AS skipped_before
  FROM dev_slates s WHERE s.n_clicks > 0 AND s.n_clicks < s.n_candidates
)"""
)


def _metrics(scored: str) -> str:
    return f"""
SELECT row_seq,
  CASE WHEN p > 0 AND m - p > 0 THEN (rank_sum - p * (p + 1) / 2.0) / (p * (m - p)) END AS auc,
  coalesce(1.0 / first_hit, 0.0) AS mrr,
  CASE WHEN idcg5 > 0 THEN dcg5 / idcg5 ELSE 0.0 END AS ndcg_5,
  CASE WHEN idcg10 > 0 THEN dcg10 / idcg10 ELSE 0.0 END AS ndcg_10
FROM (
  SELECT row_seq, sum(clicked) AS p, count(*) AS m,
    sum(CASE WHEN clicked = 1 THEN r_asc END) AS rank_sum,
    min(CASE WHEN clicked = 1 THEN r_desc END) AS first_hit,
    sum(CASE WHEN r_desc <= 5 THEN (pow(2, clicked) - 1) / log2(r_desc + 1) ELSE 0 END) AS dcg5,
    sum(CASE WHEN r_ideal <= 5 THEN (pow(2, clicked) - 1) / log2(r_ideal + 1) ELSE 0 END) AS idcg5,
    sum(CASE WHEN r_desc <= 10 THEN (pow(2, clicked) - 1) / log2(r_desc + 1) ELSE 0 END) AS dcg10,
    sum(CASE WHEN r_ideal <= 10 THEN (pow(2, clicked) - 1) / log2(r_ideal + 1) ELSE 0 END) AS idcg10
  FROM (
    SELECT *,
      rank() OVER (PARTITION BY row_seq ORDER BY round(score, 9))
        + (count(*) OVER (PARTITION BY row_seq, round(score, 9)) - 1) / 2.0 AS r_asc,
      row_number() OVER (PARTITION BY row_seq ORDER BY round(score, 9) DESC, pos) AS r_desc,
      row_number() OVER (PARTITION BY row_seq ORDER BY clicked DESC, pos) AS r_ideal
    FROM {scored} WHERE row_seq IN (SELECT row_seq FROM evaluable))
  GROUP BY row_seq)
"""


SCORE_BY_CONTENT = "WITH " + SCORED_CTES + "\nSELECT * FROM content\n"
SCORE_BY_POPULARITY = "WITH " + SCORED_CTES + "\nSELECT * FROM pop_scored\n"
EVALUABLE_IMPRESSIONS = "WITH " + SCORED_CTES + "\nSELECT * FROM evaluable\n"
IMPRESSION_AUC = "WITH " + SCORED_CTES + ", mt AS (" + _metrics("content") + ")\nSELECT row_seq, auc FROM mt\n"
IMPRESSION_MRR = "WITH " + SCORED_CTES + ", mt AS (" + _metrics("content") + ")\nSELECT row_seq, mrr FROM mt\n"
IMPRESSION_NDCG = (
    "WITH " + SCORED_CTES + ", mt AS (" + _metrics("content") + ")\n"
    "SELECT row_seq, ndcg_5, ndcg_10 FROM mt\n"
)
RANKING_REPORT = (
    "WITH "
    + SCORED_CTES
    + ", mc AS ("
    + _metrics("content")
    + "), mp AS ("
    + _metrics("pop_scored")
    + """),
skipped AS (SELECT count(*) AS skipped FROM dev_slates
            WHERE NOT (n_clicks > 0 AND n_clicks < n_candidates))
SELECT 'content' AS policy, count(*) AS evaluated, (SELECT skipped FROM skipped) AS skipped,
       avg(auc) AS auc, avg(mrr) AS mrr, avg(ndcg_5) AS ndcg_5, avg(ndcg_10) AS ndcg_10 FROM mc
UNION ALL
SELECT 'popularity', count(*), (SELECT skipped FROM skipped),
       avg(auc), avg(mrr), avg(ndcg_5), avg(ndcg_10) FROM mp
"""
)

GLOBAL_AUC = (
    "WITH "
    + SCORED_CTES
    + """,
s AS (SELECT round(score, 9) AS s, sum(clicked) AS pos, sum(1 - clicked) AS neg FROM content GROUP BY 1),
acc AS (SELECT pos, neg,
          coalesce(sum(neg) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
            AS below
        FROM s)
SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc,
       coalesce(sum(pos), 0)::BIGINT AS positives, coalesce(sum(neg), 0)::BIGINT AS negatives
FROM acc
"""
)

PRECISION_AT_K = (
    "WITH "
    + SCORED_CTES
    + """,
top AS (SELECT clicked FROM content ORDER BY round(score, 9) DESC, row_seq, pos LIMIT 500)
SELECT 500 AS k, coalesce((SELECT avg(clicked) FROM top), 0.0) AS precision,
       (SELECT avg(clicked) FROM content) AS base_rate,
       CASE WHEN (SELECT avg(clicked) FROM content) <> 0
            THEN coalesce((SELECT avg(clicked) FROM top), 0.0) / (SELECT avg(clicked) FROM content)
       END AS lift
"""
)

CAMPAIGN_POOL = (
    "WITH "
    + SCORED_CTES
    + """
SELECT CAST(row_number() OVER (ORDER BY popularity DESC, news_id) AS INTEGER) AS rank,
       news_id, popularity
FROM popularity WHERE news_id IN (SELECT news_id FROM vectors)
ORDER BY popularity DESC, news_id LIMIT 500
"""
)

DESK_REPRESENTATIVES = (
    "WITH "
    + SCORED_CTES
    + """,
ordered AS (
  SELECT coalesce(news_id, '') AS news_id,
         min(CASE WHEN split = 'train' THEN 0 ELSE 1 END * 1e15 + row_seq) AS ord
  FROM news GROUP BY 1
),
arts AS (
  SELECT a.news_id, a.category, coalesce(p.popularity, 0.0) AS pop, o.ord
  FROM articles a LEFT JOIN popularity p USING (news_id) LEFT JOIN ordered o USING (news_id)
  WHERE a.category <> ''
),
desks AS (
  SELECT category, count(*) AS n_articles,
         row_number() OVER (ORDER BY count(*) DESC, category) AS arm_rank
  FROM arts GROUP BY category
),
best AS (
  SELECT category, news_id, pop FROM (
    SELECT *, row_number() OVER (PARTITION BY category ORDER BY pop DESC, ord) AS rn FROM arts)
  WHERE rn = 1
)
SELECT CAST(d.arm_rank AS INTEGER) AS arm_rank, d.category, d.n_articles, b.news_id, b.pop AS popularity
FROM desks d JOIN best b USING (category) WHERE d.arm_rank <= 12
"""
)

CAP_TRAINING_ROWS = (
    "WITH "
    + TRAIN_CTES
    + """,
s AS (SELECT row_seq, len(slate)::INTEGER AS n_candidates FROM impressions WHERE split = 'train'),
c AS (SELECT row_seq, n_candidates,
        coalesce(sum(n_candidates) OVER (ORDER BY row_seq
          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT AS events_before FROM s)
SELECT * FROM c WHERE events_before < 300000
"""
)

RECOMMEND_TOP_N = (
    "WITH "
    + SCORED_CTES
    + """,
scored AS (
  SELECT r.user_id, v.news_id, list_dot_product(r.vec_or_global, v.vec) AS score
  FROM resolved r CROSS JOIN vectors v
  WHERE NOT EXISTS (SELECT 1 FROM history h WHERE h.user_id = r.user_id AND h.news_id = v.news_id)
)
SELECT user_id, CAST(rank AS INTEGER) AS rank, news_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, news_id) AS rank
  FROM scored)
WHERE rank <= 5
"""
)

UNSEEN_CANDIDATES = (
    "WITH "
    + SCORED_CTES
    + """
SELECT p.user_id, v.news_id FROM profiles p CROSS JOIN vectors v
WHERE NOT EXISTS (SELECT 1 FROM history h WHERE h.user_id = p.user_id AND h.news_id = v.news_id)
"""
)
