"""Reference SQL (DuckDB dialect) for the rollups, send time and fatigue."""

from inkpulse.operators.logs_sql import ARTICLES_CTES, LINES_CTES, PROFILES_CTES

TRAIN_CTES = LINES_CTES + ",\ntrain AS (SELECT * FROM events WHERE split = 'train')"

CTR_BY_HOUR = (
    "WITH "
    + TRAIN_CTES
    + """
SELECT hour, count(*) AS impressions, sum(clicked)::BIGINT AS clicks,
       sum(clicked) / count(*) AS ctr
FROM train GROUP BY hour
"""
)

USER_STATS = (
    "WITH "
    + TRAIN_CTES
    + """
SELECT user_id, count(*) AS impressions, sum(clicked)::BIGINT AS clicks FROM train GROUP BY user_id
"""
)

USER_HOUR_COUNTS = (
    "WITH "
    + TRAIN_CTES
    + """
SELECT user_id, hour, count(*) AS impressions, sum(clicked)::BIGINT AS clicks
FROM train GROUP BY user_id, hour
"""
)

TOP_USERS = (
    "WITH "
    + TRAIN_CTES
    + """,
s AS (SELECT user_id, count(*) AS impressions, sum(clicked)::BIGINT AS clicks,
             sum(clicked) / count(*) AS ctr
      FROM train GROUP BY user_id HAVING count(*) >= 5)
SELECT CAST(row_number() OVER (ORDER BY clicks DESC, ctr DESC, user_id) AS INTEGER) AS rank,
       user_id, impressions, clicks, ctr
FROM s ORDER BY clicks DESC, ctr DESC, user_id LIMIT 20
"""
)

CTR_BY_CATEGORY_CTES = (
    TRAIN_CTES
    + ",\n"
    + ARTICLES_CTES
    + """,
by_cat AS (
  SELECT a.category, sum(p.n) AS impressions, sum(p.c) AS clicks, sum(p.c) / sum(p.n) AS ctr
  FROM (SELECT news_id, count(*) AS n, sum(clicked) AS c FROM train GROUP BY news_id) p
  JOIN articles a USING (news_id)
  GROUP BY a.category
),
ranked_cat AS (
  SELECT CAST(row_number() OVER (ORDER BY impressions DESC, category) AS INTEGER) AS rank,
         category, impressions::BIGINT AS impressions, clicks::BIGINT AS clicks, ctr
  FROM by_cat
)"""
)

CTR_BY_CATEGORY = "WITH " + CTR_BY_CATEGORY_CTES + "\nSELECT * FROM ranked_cat\n"

ARTICLE_POPULARITY = (
    "WITH "
    + TRAIN_CTES
    + """
SELECT news_id, count(*) AS impressions, sum(clicked)::BIGINT AS clicks,
       (sum(clicked) + 1) / (count(*) + 10) AS popularity
FROM train GROUP BY news_id
"""
)

ENGAGEMENT_SUMMARY = (
    "WITH "
    + CTR_BY_CATEGORY_CTES
    + """,
hours AS (SELECT hour, sum(clicked) / count(*) AS ctr FROM train GROUP BY hour),
leaders AS (
  SELECT user_id, row_number() OVER (ORDER BY clicks DESC, ctr DESC, user_id) AS rk FROM (
    SELECT user_id, sum(clicked) AS clicks, sum(clicked) / count(*) AS ctr
    FROM train GROUP BY user_id HAVING count(*) >= 5)
)
SELECT (SELECT hour FROM hours ORDER BY ctr DESC, hour LIMIT 1)::INTEGER AS peak_hour,
       (SELECT ctr FROM hours ORDER BY ctr DESC, hour LIMIT 1) AS peak_ctr,
       (SELECT count(*) FROM train) AS train_events,
       coalesce((SELECT list(category ORDER BY rank) FROM ranked_cat WHERE rank <= 10),
                []::VARCHAR[]) AS top_desks,
       coalesce((SELECT list(user_id ORDER BY rk) FROM leaders WHERE rk <= 10),
                []::VARCHAR[]) AS top_readers
"""
)

DATASET_SUMMARY = (
    "WITH "
    + PROFILES_CTES
    + """
SELECT (SELECT count(*) FROM behaviors WHERE split = 'train') AS train_rows,
       (SELECT count(*) FROM behaviors WHERE split = 'dev') AS dev_rows,
       (SELECT count(*) FROM articles) AS articles,
       (SELECT count(*) FROM profiles) AS profiled_readers
"""
)

CURVE_CTES = (
    TRAIN_CTES
    + """,
uh AS (SELECT user_id, hour, count(*) AS n, sum(clicked) AS c FROM train GROUP BY user_id, hour),
tot AS (SELECT sum(n) AS tn, sum(c) AS tc FROM uh WHERE hour BETWEEN 0 AND 23),
per_hour AS (SELECT hour, sum(n) AS n, sum(c) AS c FROM uh WHERE hour BETWEEN 0 AND 23 GROUP BY hour),
curve AS (
  SELECT h.hour::INTEGER AS hour, coalesce(p.n, 0)::BIGINT AS impressions,
         coalesce(p.c, 0)::BIGINT AS clicks,
         CASE WHEN coalesce(t.tc, 0) <= 0 THEN 0.0
              WHEN coalesce(p.n, 0) = 0 THEN t.tc / t.tn
              ELSE (p.c + 1.0) / (p.n + 1.0 / (t.tc / t.tn)) END AS rate
  FROM range(24) h(hour) LEFT JOIN per_hour p ON p.hour = h.hour CROSS JOIN tot t
),
best AS (
  SELECT CASE WHEN (SELECT coalesce(tc, 0) FROM tot) > 0
              THEN (SELECT hour FROM curve ORDER BY round(rate, 12) DESC, hour LIMIT 1)
              ELSE 12 END AS best_hour
),
stats AS (SELECT user_id, count(*) AS n FROM train GROUP BY user_id),
ucurve AS (
  SELECT s.user_id, c.hour,
         CASE WHEN s.n >= 5 THEN (coalesce(uh.c, 0) + 20 * c.rate) / (coalesce(uh.n, 0) + 20)
              ELSE c.rate END AS rate,
         s.n >= 5 AS personalised
  FROM stats s CROSS JOIN curve c LEFT JOIN uh ON uh.user_id = s.user_id AND uh.hour = c.hour
),
own AS (
  SELECT user_id, hour AS own_hour FROM (
    SELECT user_id, hour,
           row_number() OVER (PARTITION BY user_id ORDER BY round(rate, 12) DESC, hour) AS rn
    FROM ucurve WHERE personalised)
  WHERE rn = 1
),
send_hours AS (
  SELECT r.user_id, coalesce(o.own_hour, b.best_hour)::INTEGER AS send_hour,
         o.own_hour IS NOT NULL AS personalised, b.best_hour::INTEGER AS global_best_hour
  FROM (SELECT DISTINCT coalesce(user_id, '') AS user_id FROM behaviors) r
  LEFT JOIN own o USING (user_id) CROSS JOIN best b
)"""
)

GLOBAL_HOUR_CURVE = (
    "WITH "
    + CURVE_CTES
    + """
SELECT c.hour, c.impressions, c.clicks, c.rate, c.hour = b.best_hour AS is_best
FROM curve c CROSS JOIN best b
"""
)

USER_HOUR_CURVE = "WITH " + CURVE_CTES + "\nSELECT user_id, hour, rate, personalised FROM ucurve\n"

BEST_SEND_HOUR = "WITH " + CURVE_CTES + "\nSELECT * FROM send_hours\n"

SEND_TIME_REPORT = (
    "WITH "
    + CURVE_CTES
    + """,
dev AS (SELECT e.*, s.send_hour, s.personalised FROM events e LEFT JOIN send_hours s USING (user_id)
        WHERE e.split = 'dev'),
agg AS (
  SELECT sum(CASE WHEN hour = send_hour THEN clicked END) AS cb,
         count(CASE WHEN hour = send_hour THEN 1 END) AS nb,
         sum(CASE WHEN hour = send_hour THEN NULL ELSE clicked END) AS co,
         count(CASE WHEN hour = send_hour THEN NULL ELSE 1 END) AS no,
         count(DISTINCT user_id) AS readers, count(DISTINCT row_seq) AS slates,
         count(DISTINCT CASE WHEN personalised THEN user_id END) AS personalised_readers
  FROM dev
),
r AS (SELECT CASE WHEN nb > 0 THEN cb / nb ELSE 0.0 END AS best_ctr,
             CASE WHEN no > 0 THEN co / no ELSE 0.0 END AS other_ctr, * FROM agg)
SELECT best_ctr, other_ctr, best_ctr - other_ctr AS uplift,
       CASE WHEN other_ctr <> 0 THEN (best_ctr - other_ctr) / other_ctr END AS relative_uplift,
       readers, slates, personalised_readers
FROM r
"""
)

PERCENTILE_CTES = (
    TRAIN_CTES
    + """,
ustats AS (SELECT user_id, count(*) AS n, sum(clicked) AS c FROM train GROUP BY user_id),
eng AS (
  SELECT user_id, round((c + 10 * (SELECT sum(c) / sum(n) FROM ustats)) / (n + 10), 12) AS engagement
  FROM ustats
),
pct AS (
  SELECT e.user_id, e.engagement,
         ((SELECT count(*) FROM eng x WHERE x.engagement < e.engagement)
          + ((SELECT count(*) FROM eng x WHERE x.engagement = e.engagement) + 1) / 2.0)
         / (SELECT count(*) FROM eng) AS percentile
  FROM eng e
)"""
)

ENGAGEMENT_PERCENTILE = "WITH " + PERCENTILE_CTES + "\nSELECT * FROM pct\n"

RISK_SQL = "least(1.0, 0.002 * exp(0.35 * greatest(0, {s} - 1)) * (2 - {q}))"

UNSUBSCRIBE_RISK = (
    "WITH "
    + PERCENTILE_CTES
    + f"""
SELECT r.user_id, s.sends::INTEGER AS sends,
       {RISK_SQL.format(s="s.sends", q="coalesce(p.percentile, 0.5)")} AS risk
FROM (SELECT DISTINCT coalesce(user_id, '') AS user_id FROM behaviors) r
LEFT JOIN pct p USING (user_id) CROSS JOIN range(1, 11) s(sends)
"""
)

CAP_CTES = (
    PERCENTILE_CTES
    + """,
firsts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at) AS rn
    FROM send_requests)
  WHERE rn = 1
),
walk AS (
  SELECT f.*, CAST(date_trunc('week', timezone('UTC', f.event_ts)) AS DATE) AS week_start,
         coalesce(p.percentile, 0.5) AS q,
         row_number() OVER (PARTITION BY f.user_id, date_trunc('week', timezone('UTC', f.event_ts))
                            ORDER BY f.score DESC NULLS LAST, f.request_id) AS send_rank
  FROM firsts f LEFT JOIN pct p USING (user_id)
),
kept AS (
  -- the walk keeps a prefix: a rank survives while every earlier rank was allowed
  SELECT w.* FROM walk w
  WHERE w.send_rank <= 4
    AND NOT EXISTS (
      SELECT 1 FROM range(1, 5) j(s)
      WHERE j.s <= w.send_rank
        AND """
    + RISK_SQL.format(s="j.s", q="w.q")
    + """ > 0.02)
)"""
)

FREQUENCY_CAP = (
    "WITH "
    + CAP_CTES
    + f"""
SELECT request_id, user_id, week_start, news_id, score, send_rank::INTEGER AS send_rank,
       {RISK_SQL.format(s="send_rank", q="q")} AS risk
FROM kept
"""
)

FATIGUE_REPORT = (
    "WITH "
    + CAP_CTES
    + f""",
per_reader AS (
  SELECT w.week_start, w.user_id, count(*) AS proposed, count(k.request_id) AS kept_n,
         any_value(w.q) AS q,
         sum(coalesce(w.score, 0)) AS score_all,
         sum(CASE WHEN k.request_id IS NOT NULL THEN coalesce(w.score, 0) ELSE 0 END) AS score_kept
  FROM walk w LEFT JOIN kept k USING (request_id)
  GROUP BY w.week_start, w.user_id
)
SELECT week_start, sum(proposed)::BIGINT AS proposed, sum(proposed - kept_n)::BIGINT AS suppressed,
       sum(proposed - kept_n) / sum(proposed) AS suppression_rate,
       count(CASE WHEN proposed > kept_n AND kept_n >= 4 THEN 1 END) AS readers_at_cap,
       count(CASE WHEN proposed > kept_n AND kept_n < 4 THEN 1 END) AS readers_over_risk,
       avg({RISK_SQL.format(s="proposed", q="q")}) AS mean_risk_before,
       coalesce(avg(CASE WHEN kept_n > 0 THEN {RISK_SQL.format(s="kept_n", q="q")} END), 0.0)
         AS mean_risk_after,
       CASE WHEN sum(score_all) > 0 THEN sum(score_kept) / sum(score_all) ELSE 0.0 END AS score_kept
FROM per_reader GROUP BY week_start
"""
)
