"""Reference SQL (DuckDB dialect) for parsing, vectors and profiles.

Each constant states in plain SQL what the matching operator returns, over
views named after the input tables. The tests run both and compare. The
`*_CTES` strings are shared building blocks of those statements.
"""

# Lines with hour, history list and slate of (news_id, clicked).
LINES_CTES = r"""
lines AS (
  SELECT row_seq, split,
    coalesce(impression_id, '') AS impression_id,
    coalesce(user_id, '') AS user_id,
    CASE
      WHEN regexp_matches(coalesce(time, ''), '^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2} (AM|PM)$')
           AND try_strptime(time, '%m/%d/%Y %I:%M:%S %p') IS NOT NULL
        THEN hour(try_strptime(time, '%m/%d/%Y %I:%M:%S %p'))
      WHEN regexp_matches(coalesce(time, ''), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$')
           AND try_strptime(time, '%Y-%m-%dT%H:%M:%S') IS NOT NULL
        THEN hour(try_strptime(time, '%Y-%m-%dT%H:%M:%S'))
      ELSE 12
    END::INTEGER AS hour,
    regexp_extract_all(coalesce(history, ''), '\S+') AS history,
    list_transform(
      list_filter(regexp_extract_all(coalesce(impressions, ''), '\S+'),
                  lambda t: regexp_matches(t, '^(.*)-([01])$')),
      lambda t: {'news_id': regexp_extract(t, '^(.*)-([01])$', 1),
                 'clicked': CAST(regexp_extract(t, '^(.*)-([01])$', 2) AS INTEGER)}) AS slate
  FROM behaviors
),
impressions AS (SELECT * FROM lines WHERE len(slate) > 0),
events AS (
  SELECT row_seq, CAST(i - 1 AS INTEGER) AS pos, split, impression_id, user_id,
         slate[i].news_id AS news_id, slate[i].clicked AS clicked, hour
  FROM impressions, LATERAL (SELECT unnest(generate_series(1, len(slate))) AS i)
)
"""

ARTICLES_CTES = r"""
articles AS (
  SELECT news_id, split, category, subcategory, title, abstract, url, title_entities,
         abstract_entities
  FROM (
    SELECT coalesce(news_id, '') AS news_id, split,
      coalesce(category, '') AS category, coalesce(subcategory, '') AS subcategory,
      coalesce(title, '') AS title, coalesce(abstract, '') AS abstract,
      coalesce(url, '') AS url, coalesce(title_entities, '') AS title_entities,
      coalesce(abstract_entities, '') AS abstract_entities,
      row_number() OVER (PARTITION BY coalesce(news_id, '')
                         ORDER BY CASE WHEN split = 'train' THEN 0 ELSE 1 END, row_seq) AS rn
    FROM news)
  WHERE rn = 1
)
"""

VECTORS_CTES = (
    ARTICLES_CTES
    + r""",
vectors AS (
  SELECT news_id, encoder,
         CASE WHEN nrm > 0 THEN list_transform(v, lambda x: x / nrm)
              ELSE list_transform(v, lambda x: 0.0::DOUBLE) END AS vec
  FROM (
    SELECT news_id, regexp_replace(encoder, '^\s+|\s+$', '', 'g') AS encoder,
           CAST(vec AS DOUBLE[]) AS v,
           sqrt(list_sum(list_transform(CAST(vec AS DOUBLE[]), lambda x: x * x))) AS nrm,
           row_number() OVER (PARTITION BY news_id ORDER BY encoded_at DESC) AS rn
    FROM article_vectors
    WHERE vec IS NOT NULL AND len(vec) = 32 AND news_id IN (SELECT news_id FROM articles))
  WHERE rn = 1
)
"""
)

PROFILES_CTES = (
    LINES_CTES
    + ","
    + VECTORS_CTES
    + r""",
firsts AS (
  SELECT user_id, history FROM (
    SELECT user_id, history,
           row_number() OVER (PARTITION BY user_id
                              ORDER BY CASE WHEN split = 'train' THEN 0 ELSE 1 END, row_seq) AS rn
    FROM impressions)
  WHERE rn = 1
),
hist_items AS (
  SELECT user_id, 0 AS k0, -1 AS k1, i AS k2, history[i] AS news_id
  FROM firsts, LATERAL (SELECT unnest(generate_series(1, len(history))) AS i)
  UNION ALL
  SELECT user_id, 1, row_seq, pos, news_id FROM events WHERE split = 'train' AND clicked = 1
),
history AS (
  SELECT user_id,
         CAST(row_number() OVER (PARTITION BY user_id ORDER BY k0, k1, k2) - 1 AS INTEGER) AS hist_pos,
         news_id
  FROM hist_items WHERE news_id IN (SELECT news_id FROM vectors)
),
profile_sums AS (
  SELECT user_id, list(x ORDER BY j) AS s, max(c) AS n_items FROM (
    SELECT h.user_id, j, sum(v.vec[j]) AS x, count(*) AS c
    FROM history h JOIN vectors v USING (news_id),
         LATERAL (SELECT unnest(generate_series(1, 32)) AS j)
    GROUP BY h.user_id, j)
  GROUP BY user_id
),
profiles AS (
  SELECT user_id,
         CASE WHEN nrm > 0 THEN list_transform(s, lambda x: x / nrm)
              ELSE list_transform(s, lambda x: 0.0::DOUBLE) END AS vec,
         n_items
  FROM (SELECT *, sqrt(list_sum(list_transform(s, lambda x: x * x))) AS nrm FROM profile_sums)
),
crowd AS (
  SELECT CASE WHEN n > 0 AND nrm > 0 THEN list_transform(s, lambda x: x / nrm)
              ELSE list_transform(generate_series(1, 32), lambda x: 0.0::DOUBLE) END AS vec,
         n AS n_profiles
  FROM (
    SELECT s, n, sqrt(list_sum(list_transform(s, lambda x: x * x))) AS nrm FROM (
      SELECT (SELECT list(x ORDER BY j) FROM (
                SELECT j, sum(vec[j]) AS x FROM profiles,
                       LATERAL (SELECT unnest(generate_series(1, 32)) AS j) GROUP BY j)) AS s,
             (SELECT count(*) FROM profiles) AS n))
),
readers AS (SELECT DISTINCT coalesce(user_id, '') AS user_id FROM behaviors),
resolved AS (
  SELECT r.user_id,
         (p.vec IS NULL OR list_bool_and(list_transform(p.vec, lambda x: x = 0))) AS cold,
         CASE WHEN p.vec IS NULL OR list_bool_and(list_transform(p.vec, lambda x: x = 0))
              THEN list_transform(generate_series(1, 32), lambda x: 0.0::DOUBLE) ELSE p.vec END AS vec,
         CASE WHEN p.vec IS NULL OR list_bool_and(list_transform(p.vec, lambda x: x = 0))
              THEN (SELECT vec FROM crowd) ELSE p.vec END AS vec_or_global
  FROM readers r LEFT JOIN profiles p USING (user_id)
)
"""
)

IMPRESSION_EVENTS = (
    "WITH "
    + LINES_CTES
    + """
SELECT row_seq, pos, split, impression_id, user_id, news_id, clicked, hour FROM events
"""
)

READ_IMPRESSIONS = (
    "WITH "
    + LINES_CTES
    + """
SELECT row_seq, split, impression_id, user_id, hour, history, slate FROM impressions
"""
)

READ_ARTICLES = "WITH " + ARTICLES_CTES + "\nSELECT * FROM articles\n"

ARTICLE_TEXT = (
    "WITH "
    + ARTICLES_CTES
    + r"""
SELECT news_id, regexp_replace(title || '. ' || abstract, '^\s+|\s+$', '', 'g') AS text
FROM articles
"""
)

EXTERNAL_EMBEDDINGS = "WITH " + VECTORS_CTES + "\nSELECT news_id, encoder, vec FROM vectors\n"

ATTACH_VECTORS = (
    "WITH "
    + LINES_CTES
    + ","
    + VECTORS_CTES
    + """
SELECT e.news_id, v.vec IS NOT NULL AS known,
       coalesce(v.vec, list_transform(generate_series(1, 32), lambda x: 0.0::DOUBLE)) AS vec
FROM (SELECT DISTINCT news_id FROM events) e LEFT JOIN vectors v USING (news_id)
"""
)

READING_HISTORY = "WITH " + PROFILES_CTES + "\nSELECT user_id, hist_pos, news_id FROM history\n"

USER_PROFILES = "WITH " + PROFILES_CTES + "\nSELECT user_id, vec, n_items FROM profiles\n"

GLOBAL_PROFILE = "WITH " + PROFILES_CTES + "\nSELECT vec, n_profiles FROM crowd\n"

RESOLVE_PROFILES = (
    "WITH " + PROFILES_CTES + "\nSELECT user_id, cold, vec, vec_or_global FROM resolved\n"
)

TOPIC_ENTROPY = (
    "WITH "
    + PROFILES_CTES
    + """,
desk AS (
  SELECT h.user_id, a.category, count(*) AS items
  FROM history h JOIN articles a USING (news_id) GROUP BY h.user_id, a.category
),
tot AS (SELECT user_id, sum(items) AS total FROM desk GROUP BY user_id)
SELECT r.user_id, coalesce(e.entropy, 0.0) AS entropy
FROM (SELECT DISTINCT user_id FROM history) r
LEFT JOIN (
  SELECT d.user_id, -sum((d.items / t.total) * ln(d.items / t.total + 1e-12)) AS entropy
  FROM desk d JOIN tot t USING (user_id) GROUP BY d.user_id) e USING (user_id)
"""
)

READER_TOP_DESKS = (
    "WITH "
    + PROFILES_CTES
    + """,
desk AS (
  SELECT h.user_id, a.category, count(*) AS items, min(h.hist_pos) AS first_pos
  FROM history h JOIN articles a USING (news_id) GROUP BY h.user_id, a.category
)
SELECT user_id, CAST(position AS INTEGER) AS position, category, items FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY items DESC, first_pos) AS position
  FROM desk)
WHERE position <= 5
"""
)
