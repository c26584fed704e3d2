"""Reference SQL for the jobs, as independent statements over the input tables.

Each constant states, in plain SQL over views named like the tables, what a
job returns for its default parameters (run day 20240315, snapshot month
202402).  The test suite runs them in DuckDB and compares with the Spark
jobs.  Fragments shared by several statements come first.
"""

# Inclusive age band of column ``age``.
AGE_BAND = """CASE WHEN age BETWEEN 1 AND 11 THEN '1-11' WHEN age BETWEEN 12 AND 15 THEN '12-15'
  WHEN age BETWEEN 16 AND 18 THEN '16-18' WHEN age BETWEEN 19 AND 23 THEN '19-23'
  WHEN age BETWEEN 24 AND 30 THEN '24-30' WHEN age BETWEEN 31 AND 40 THEN '31-40'
  WHEN age BETWEEN 41 AND 50 THEN '41-50' WHEN age IS NULL THEN NULL ELSE '' END"""

RATE_BANDS = "('12-15', '16-18', '19-23', '24-30', '31-40', '41-50')"

# Top-level JSON field of ext_info as text, null when ext_info is not a JSON object.
EXT_FIELD = """CASE WHEN json_valid(ext_info) AND json_type(ext_info::JSON) = 'OBJECT'
  THEN json_extract_string(ext_info, '$.{key}') END"""

VALID_EXPOSURE = f"""COALESCE(regexp_matches({EXT_FIELD.format(key='behavior_type')}, '^-?[0-9]+$')
  AND CASE WHEN platform IS NOT DISTINCT FROM 'IOS'
      THEN TRY_CAST({EXT_FIELD.format(key='behavior_type')} AS BIGINT) > 0
      ELSE TRY_CAST({EXT_FIELD.format(key='behavior_type')} AS BIGINT) = 0 END, FALSE)"""

VALID_SNAPSHOT = """SELECT DISTINCT * FROM users
  WHERE month_key = 202402 AND gender > 0 AND age > 0 AND age < 51 AND login_count > 0"""

ENRICHED = f"""SELECT a.hour_key, a.user_id, a.action, a.strategy_id, a.ext_info, u.gender, u.age, a.item_id,
  u.city_id, {AGE_BAND.replace('age', 'u.age')} AS age_band, a.platform
FROM raw_actions a JOIN ({VALID_SNAPSHOT}) u ON a.user_id = u.user_id
WHERE a.hour_key BETWEEN 2024031500 AND 2024031523
  AND a.action IN ('0X8A01', '0X8A02', '0X8A05', '0X8A07', '0X8A09')"""

LABELLED = f"""WITH e AS ({ENRICHED}),
clicked AS (SELECT DISTINCT user_id, item_id FROM e WHERE action = '0X8A02')
SELECT e.*, 1 AS label FROM e WHERE action = '0X8A02'
UNION ALL
SELECT e.*, 0 AS label FROM e WHERE action = '0X8A05' AND {VALID_EXPOSURE}
  AND NOT EXISTS (SELECT 1 FROM clicked c WHERE c.user_id = e.user_id AND c.item_id = e.item_id)"""

ITEM_CHANNELS = """SELECT DISTINCT TRY_CAST(trim(item_id) AS BIGINT) AS item_id, tag_id AS channel_id,
  content_id, source_id FROM item_tags WHERE tag_level = 16 AND day <= 20240315"""

ENRICH_ACTIONS_SQL = ENRICHED

VALID_USERS_SQL = VALID_SNAPSHOT

SCAN_PARTITIONS_SQL = "SELECT * FROM raw_actions WHERE hour_key BETWEEN 2024031500 AND 2024031523"

SCAN_DAY_WINDOW_SQL = "SELECT * FROM item_features WHERE day BETWEEN 20240308 AND 20240315"

SCAN_HOUR_WINDOW_SQL = "SELECT * FROM raw_actions WHERE hour_key BETWEEN 2024031200 AND 2024031423"

SCAN_MONTH_SNAPSHOT_SQL = "SELECT * FROM users WHERE month_key = 202402"

STAGE_COUNTS_SQL = f"""
SELECT 'scanned' AS stage, CAST(count(*) AS BIGINT) AS rows FROM raw_actions
  WHERE hour_key BETWEEN 2024031500 AND 2024031523
UNION ALL SELECT 'codes', CAST(count(*) AS BIGINT) FROM raw_actions
  WHERE hour_key BETWEEN 2024031500 AND 2024031523
    AND action IN ('0X8A01', '0X8A02', '0X8A05', '0X8A07', '0X8A09')
UNION ALL SELECT 'valid_users', CAST(count(*) AS BIGINT) FROM ({VALID_SNAPSHOT})
UNION ALL SELECT 'joined', CAST(count(*) AS BIGINT) FROM ({ENRICHED})"""

VALID_EXPOSURE_SQL = f"""SELECT hour_key, user_id, action, item_id, strategy_id, ext_info, platform, ts,
  {VALID_EXPOSURE} AS valid
FROM raw_actions WHERE action = '0X8A05' AND hour_key BETWEEN 2024031500 AND 2024031523"""

LABEL_SAMPLES_SQL = LABELLED

UNCLICKED_EXPOSURES_SQL = f"""WITH e AS ({ENRICHED})
SELECT * FROM e WHERE action = '0X8A05' AND NOT EXISTS (
  SELECT 1 FROM e c WHERE c.action = '0X8A02' AND c.user_id = e.user_id AND c.item_id = e.item_id)"""

ACTION_CONTEXT_SQL = f"""WITH s AS ({LABELLED})
SELECT user_id, item_id, hour_key, label,
  CASE WHEN length(CAST(hour_key AS VARCHAR)) > 8 THEN TRY_CAST(substr(CAST(hour_key AS VARCHAR), 9) AS INTEGER)
       ELSE -1 END AS hour,
  CAST(dayofweek(DATE '2024-03-15') AS INTEGER) AS weekday,
  CASE WHEN dayofweek(DATE '2024-03-15') IN (0, 6) THEN 1 ELSE 0 END AS is_weekend,
  age_band, COALESCE({EXT_FIELD.format(key='algorithm_id')}, '-1') AS algorithm_id
FROM s"""

CLICK_RATE_BY_ALGORITHM_SQL = f"""WITH e AS ({ENRICHED})
SELECT gender, age_band, algorithm_id, clicks, exposures, clicks / exposures AS rate FROM (
  SELECT gender, age_band, COALESCE({EXT_FIELD.format(key='algorithm_id')}, '-1') AS algorithm_id,
    CAST(count(*) FILTER (WHERE action = '0X8A02') AS BIGINT) AS clicks,
    CAST(count(*) FILTER (WHERE action = '0X8A01') AS BIGINT) AS exposures
  FROM e WHERE gender IN (1, 2) AND age_band IN {RATE_BANDS} AND action IN ('0X8A01', '0X8A02')
  GROUP BY ALL) WHERE clicks > 0 AND exposures > 0"""

SEGMENT_RATES = f"""WITH e AS ({ENRICHED}),
ch AS ({ITEM_CHANNELS}),
cells AS (
  SELECT age_band, gender, channel_id,
    CAST(count(*) FILTER (WHERE action = '0X8A02') AS BIGINT) AS clicks,
    CAST(count(*) FILTER (WHERE action = '0X8A01') AS BIGINT) AS exposures
  FROM e JOIN (SELECT DISTINCT item_id, channel_id FROM ch) c USING (item_id)
  WHERE gender IN (1, 2) AND age_band IN {RATE_BANDS} AND action IN ('0X8A01', '0X8A02')
  GROUP BY ALL),
people AS (SELECT user_id, gender, age FROM (SELECT DISTINCT * FROM users
  WHERE month_key = 202402 AND recent_login_count > 0)),
inter AS (
  SELECT i.type, i.item_ref, p.gender, {AGE_BAND.replace('age', 'p.age')} AS age_band
  FROM interactions i JOIN people p ON i.user_id = p.user_id
  WHERE i.hour_key BETWEEN 2024031500 AND 2024031523),
likes AS (
  SELECT age_band, gender, channel_id, CAST(count(*) AS BIGINT) AS n FROM inter
  JOIN (SELECT DISTINCT content_id, channel_id FROM ch WHERE content_id IS NOT NULL) c ON inter.item_ref = c.content_id
  WHERE type = 1 AND gender IN (1, 2) AND age_band IN {RATE_BANDS} GROUP BY ALL),
comments AS (
  SELECT age_band, gender, channel_id, CAST(count(*) AS BIGINT) AS n FROM inter
  JOIN (SELECT DISTINCT source_id, channel_id FROM ch WHERE source_id IS NOT NULL) c ON inter.item_ref = c.source_id
  WHERE type = 2 AND gender IN (1, 2) AND age_band IN {RATE_BANDS} GROUP BY ALL)
SELECT 20240315::BIGINT AS day, 'click' AS kind, age_band, gender, channel_id, clicks AS numerator,
  exposures AS denominator, clicks / exposures AS rate FROM cells WHERE clicks > 0 AND exposures > 0
UNION ALL
SELECT 20240315, 'like', l.age_band, l.gender, l.channel_id, l.n, c.clicks, l.n / c.clicks
  FROM likes l JOIN cells c USING (age_band, gender, channel_id) WHERE l.n > 0 AND c.clicks > 0
UNION ALL
SELECT 20240315, 'comment', m.age_band, m.gender, m.channel_id, m.n, c.clicks, m.n / c.clicks
  FROM comments m JOIN cells c USING (age_band, gender, channel_id) WHERE m.n > 0 AND c.clicks > 0"""

PUBLISH_SEGMENT_RATES_SQL = SEGMENT_RATES

DIMENSIONED = f"""WITH s AS ({LABELLED})
SELECT s.user_id, s.item_id, s.hour_key, s.label, s.gender, s.age_band, a.active_level, c.channel_id, ci.city_level
FROM s
JOIN (SELECT DISTINCT * FROM user_activity WHERE day = 20240315) a ON s.user_id = a.user_id
JOIN (SELECT DISTINCT item_id, channel_id FROM ({ITEM_CHANNELS})) c ON s.item_id = c.item_id
JOIN cities ci ON s.city_id = ci.city_id"""

JOIN_DIMENSIONS_SQL = DIMENSIONED

JOIN_SEGMENT_RATES_SQL = f"""WITH d AS ({DIMENSIONED}), r AS ({SEGMENT_RATES.replace('WITH e AS', 'WITH e AS', 1)})
SELECT d.user_id, d.item_id, d.hour_key, d.label, d.channel_id, rc.rate AS channel_click_rate,
  rl.rate AS channel_like_rate, rm.rate AS channel_comment_rate
FROM d
JOIN r rc ON rc.kind = 'click' AND rc.age_band = d.age_band AND rc.gender = d.gender AND rc.channel_id = d.channel_id
JOIN r rl ON rl.kind = 'like' AND rl.age_band = d.age_band AND rl.gender = d.gender AND rl.channel_id = d.channel_id
JOIN r rm ON rm.kind = 'comment' AND rm.age_band = d.age_band AND rm.gender = d.gender AND rm.channel_id = d.channel_id"""

RANKED = f"""WITH s AS ({LABELLED}),
content AS (SELECT DISTINCT item_id, content_id FROM item_features WHERE day <= 20240315),
rs AS (SELECT * FROM ranker_scores WHERE hour_key BETWEEN 2024031500 AND 2024031523),
latest AS (SELECT r.* FROM rs r JOIN (SELECT user_id, content_id, max(hour_key) AS hk FROM rs GROUP BY ALL) m
  ON r.user_id = m.user_id AND r.content_id = m.content_id AND r.hour_key = m.hk),
sc AS (SELECT user_id, content_id, min(network) AS network, max(doc_score) AS doc_score,
  max(user_model_score) AS user_model_score, max(hot_score) AS hot_score, max(tag_score) AS tag_score,
  max(hq_tag_score) AS hq_tag_score FROM latest GROUP BY ALL)
SELECT s.user_id, s.item_id, s.hour_key, s.label, c.content_id, sc.network, sc.doc_score, sc.user_model_score,
  sc.hot_score, sc.tag_score, sc.hq_tag_score
FROM s JOIN content c ON s.item_id = c.item_id
JOIN sc ON sc.user_id = s.user_id AND sc.content_id = c.content_id"""

JOIN_RANKER_SCORES_SQL = RANKED

JOIN_ITEM_TOPICS_SQL = f"""WITH s AS ({LABELLED}),
t AS (SELECT * FROM item_topics WHERE day BETWEEN 20240308 AND 20240315 AND topics IS NOT NULL),
l AS (SELECT DISTINCT t.item_id, t.day AS topic_day, t.topics FROM t
  JOIN (SELECT item_id, max(day) AS d FROM t GROUP BY item_id) m ON t.item_id = m.item_id AND t.day = m.d)
SELECT s.user_id, s.item_id, s.hour_key, s.label, l.topic_day, l.topics FROM s JOIN l ON s.item_id = l.item_id"""

FILL_ITEM_DEFAULTS_SQL = f"""WITH s AS ({LABELLED}),
m AS (SELECT item_id, max(completion) AS c, max(CAST(stay_time AS DOUBLE)) AS t FROM item_features
  WHERE day = 20240315 GROUP BY item_id)
SELECT s.user_id, s.item_id, s.hour_key, s.label, COALESCE(m.c, 0.0) AS read_complete,
  COALESCE(m.t, 0.0) AS read_time FROM s LEFT JOIN m ON s.item_id = m.item_id"""

ONE_HOT_SLOTS_SQL = f"""WITH s AS ({LABELLED}), h AS (SELECT s.*,
  CASE WHEN length(CAST(hour_key AS VARCHAR)) > 8 THEN TRY_CAST(substr(CAST(hour_key AS VARCHAR), 9) AS INTEGER)
       ELSE -1 END AS hour FROM s)
SELECT h.user_id, h.item_id, h.hour_key, h.label,
  CASE WHEN hour BETWEEN 0 AND 23 THEN hour END AS hour_slot,
  CASE WHEN age BETWEEN 0 AND 59 THEN CAST(age AS INTEGER) END AS age_slot,
  CASE WHEN gender BETWEEN 0 AND 2 THEN CAST(gender AS INTEGER) END AS gender_slot,
  CASE WHEN c.city_level BETWEEN 0 AND 5 THEN CAST(c.city_level AS INTEGER) END AS city_slot,
  CAST(dayofweek(DATE '2024-03-15') AS INTEGER) AS weekday_slot
FROM h LEFT JOIN cities c ON h.city_id = c.city_id"""

CLASS_BALANCE_SQL = f"""WITH s AS ({LABELLED})
SELECT 'all' AS split, CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS positives,
  CAST(count(*) FILTER (WHERE label = 0) AS BIGINT) AS negatives,
  CASE WHEN count(*) FILTER (WHERE label = 0) = 0 THEN NULL
       ELSE count(*) FILTER (WHERE label = 1) / count(*) FILTER (WHERE label = 0) END AS ratio FROM s"""

LABEL_HISTOGRAM_SQL = f"""WITH d AS ({DIMENSIONED}),
b AS (SELECT label, CASE WHEN active_level < 0.5 THEN 0 WHEN active_level < 1 THEN 1
  WHEN active_level >= 9 THEN 10 ELSE CAST(floor(active_level) AS INTEGER) + 1 END AS bin
  FROM d WHERE active_level IS NOT NULL),
grid AS (SELECT bin, label FROM range(0, 11) r(bin), (VALUES (0), (1)) l(label))
SELECT CAST(g.bin AS INTEGER) AS bin, g.label, CAST(count(b.bin) AS BIGINT) AS rows
FROM grid g LEFT JOIN b ON g.bin = b.bin AND g.label = b.label GROUP BY g.bin, g.label"""

WITHIN_USER_AUC_SQL = f"""WITH r AS ({RANKED}), x AS (SELECT * FROM r WHERE user_model_score IS NOT NULL),
p AS (SELECT user_id, user_model_score AS s FROM x WHERE label = 1),
n AS (SELECT user_id, user_model_score AS s FROM x WHERE label = 0)
SELECT CAST(count(*) AS BIGINT) AS pairs,
  CASE WHEN count(*) = 0 THEN NULL ELSE avg(CASE WHEN p.s > n.s THEN 1.0 ELSE 0.0 END) END AS auc
FROM p JOIN n ON p.user_id = n.user_id"""

WEEKLY_CHANNEL_CLICK_RATES_SQL = f"""WITH a AS (
  SELECT CAST(hour_key // 100 AS BIGINT) AS day, user_id, item_id, action FROM raw_actions
  WHERE hour_key BETWEEN 2024031100 AND 2024031723 AND action IN ('0X8A01', '0X8A02')),
u AS (SELECT DISTINCT * FROM users WHERE month_key = 202402 AND gender > 0 AND age > 0 AND age < 51
  AND login_count > 0),
e AS (SELECT a.* FROM a JOIN u ON a.user_id = u.user_id),
tg AS (SELECT TRY_CAST(trim(item_id) AS BIGINT) AS item_id, tag_id AS channel_id, min(day) AS first_day
  FROM item_tags WHERE tag_level = 16 GROUP BY ALL),
c AS (SELECT e.day, tg.channel_id, CAST(count(*) FILTER (WHERE action = '0X8A02') AS BIGINT) AS clicks,
  CAST(count(*) FILTER (WHERE action = '0X8A01') AS BIGINT) AS exposures
  FROM e JOIN tg ON e.item_id = tg.item_id AND tg.first_day <= e.day GROUP BY ALL),
r AS (SELECT *, clicks / exposures AS rate FROM c WHERE clicks > 0 AND exposures > 0)
SELECT r.day, r.channel_id, r.clicks, r.exposures, r.rate,
  CASE WHEN r.day = 20240311 THEN NULL ELSE r.rate - p.rate END AS change
FROM r LEFT JOIN r p ON p.channel_id = r.channel_id
  AND p.day = CAST(strftime(strptime(CAST(r.day AS VARCHAR), '%Y%m%d') - INTERVAL 1 DAY, '%Y%m%d') AS BIGINT)"""

TOPIC_ELEMENT_SQL = "SELECT day, item_id, COALESCE(CAST(topics[1] AS DOUBLE), 0.0) AS value FROM item_topics"

SCALED_COLUMNS_SQL = """SELECT item_id, title_length / 20.0 AS title_scaled, quality_score / 17.0 AS quality_scaled
FROM item_features WHERE day = 20240315"""

ITEM_COLUMNS = ("day", "item_id", "content_id", "source_id", "title_length", "cover_pics", "quality_score",
                "account_score", "stay_time", "completion", "avg_stay_time", "title_ellipsis", "read_score",
                "click_score", "like_score", "comment_score", "health_score", "res_score")

REQUIRE_COMPLETE_SQL = ("SELECT * FROM item_features WHERE day = 20240315 AND "
                        + " AND ".join(f"{c} IS NOT NULL" for c in ITEM_COLUMNS))

REQUIRE_NON_NEGATIVE_SQL = ("SELECT * FROM item_features WHERE day = 20240315 AND "
                            + " AND ".join(f"{c} >= 0" for c in ITEM_COLUMNS if c != "content_id"))

ITEM_QUALITY_BY_COVER_SQL = """SELECT cover_pics, max(quality_score) AS max_quality, avg(quality_score) AS avg_quality,
  sum(quality_score) AS sum_quality, CAST(count(*) AS BIGINT) AS rows
FROM item_features WHERE day = 20240315 GROUP BY cover_pics"""

TABLE_TO_LIBSVM_SQL = """SELECT CAST(title_ellipsis AS VARCHAR) || ' 1:' || CAST(title_length AS VARCHAR)
  || ' 2:' || CAST(cover_pics AS VARCHAR) AS line FROM item_features WHERE day = 20240315"""

USER_MONTH_CHANGES_SQL = """WITH b AS (SELECT DISTINCT * FROM users WHERE month_key = 202401),
a AS (SELECT DISTINCT * FROM users WHERE month_key = 202402)
SELECT b.user_id, b.age AS age_before, a.age AS age_after, b.city_id AS city_before, a.city_id AS city_after
FROM b JOIN a ON b.user_id = a.user_id
WHERE b.age IS DISTINCT FROM a.age OR b.city_id IS DISTINCT FROM a.city_id"""

PREVIEW_TOP_ITEMS_SQL = """SELECT CAST(row_number() OVER (ORDER BY clicks DESC, item_id) AS INTEGER) AS rank,
  item_id, clicks FROM (
  SELECT item_id, CAST(count(*) AS BIGINT) AS clicks FROM raw_actions
  WHERE action = '0X8A02' AND hour_key BETWEEN 2024031500 AND 2024031523 AND item_id IS NOT NULL
  GROUP BY item_id) ORDER BY clicks DESC, item_id LIMIT 20"""

STRATEGY_TOKEN_COUNT_SQL = """SELECT token, CAST(count(*) AS BIGINT) AS count FROM (
  SELECT unnest(regexp_split_to_array(strategy_id, '\\s+')) AS token FROM raw_actions
  WHERE strategy_id IS NOT NULL) WHERE token <> '' GROUP BY token"""

ACTION_LOG_QUALITY_SQL = """WITH g AS (
  SELECT hour_key, user_id, action, item_id, strategy_id, ext_info, platform, ts, count(*) AS n
  FROM raw_actions GROUP BY ALL),
f AS (SELECT *, NOT COALESCE(CASE WHEN json_valid(ext_info) THEN json_type(ext_info::JSON) = 'OBJECT' END, FALSE)
  AS bad_ext FROM g)
SELECT hour_key, CAST(sum(n) AS BIGINT) AS rows, CAST(sum(n - 1) AS BIGINT) AS repeats,
  CAST(COALESCE(sum(n) FILTER (WHERE user_id IS NULL), 0) AS BIGINT) AS null_user,
  CAST(COALESCE(sum(n) FILTER (WHERE user_id = 0), 0) AS BIGINT) AS anonymous,
  CAST(COALESCE(sum(n) FILTER (WHERE bad_ext), 0) AS BIGINT) AS bad_ext,
  CAST(COALESCE(sum(n) FILTER (WHERE action NOT IN ('0X8A01', '0X8A02', '0X8A05', '0X8A07', '0X8A09')), 0) AS BIGINT)
    AS other_code,
  CAST(COALESCE(sum(n) FILTER (WHERE ts < strptime(CAST(hour_key AS VARCHAR), '%Y%m%d%H')::TIMESTAMPTZ), 0) AS BIGINT)
    AS late
FROM f GROUP BY hour_key"""

LATEST_PROFILE_SQL = """SELECT day, user_id, profile FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY day DESC, profile DESC) AS rn
  FROM profiles WHERE day <= 20240315 AND profile IS NOT NULL) WHERE rn = 1"""

VOCABULARY = """SELECT channel_id, CAST(row_number() OVER (ORDER BY channel_id) - 1 AS INTEGER) AS position,
  CAST(count(*) OVER () AS INTEGER) AS width
FROM (SELECT DISTINCT channel_id FROM channel_catalog WHERE day = {day} AND level = 2)"""

BUILD_VOCABULARY_SQL = VOCABULARY.format(day=20240317)

VOCABULARY_DIFF_SQL = f"""WITH o AS ({VOCABULARY.format(day=20240314)}), n AS ({VOCABULARY.format(day=20240317)})
SELECT COALESCE(o.channel_id, n.channel_id) AS channel_id, o.position AS old_position, n.position AS new_position,
  CASE WHEN o.position IS NULL THEN 'added' WHEN n.position IS NULL THEN 'removed'
       WHEN o.position <> n.position THEN 'moved' ELSE 'same' END AS status
FROM o FULL JOIN n ON o.channel_id = n.channel_id"""

PREDICTIONS = """SELECT line, CASE WHEN json_valid(line) AND json_type(line::JSON) = 'OBJECT'
    AND json_type(line::JSON, '$.label') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
    AND CAST(json_extract(line, '$.label') AS DOUBLE) IN (0, 1)
    AND json_type(line::JSON, '$.probabilities.values') = 'ARRAY'
    AND json_array_length(line::JSON, '$.probabilities.values') >= 2
    AND list_bool_and(list_transform(json_extract(line, '$.probabilities.values[*]'),
        lambda x: json_type(x) IN ('UBIGINT', 'BIGINT', 'DOUBLE')))
  THEN TRUE ELSE FALSE END AS good FROM prediction_lines"""

PARSED = f"""SELECT CAST(json_extract(line, '$.label') AS DOUBLE) AS label,
  CAST(json_extract(line, '$.probabilities.values[1]') AS DOUBLE) AS score
FROM ({PREDICTIONS}) WHERE good"""

PARSE_PREDICTIONS_SQL = PARSED

SCORE_PAIRS_ROUNDTRIP_SQL = PARSED

PREDICTION_RMSE_SQL = f"""SELECT CAST(count(*) AS BIGINT) AS rows, sqrt(avg((score - label) * (score - label))) AS rmse
FROM ({PARSED})"""

PREDICTION_AUC_SQL = f"""WITH p AS ({PARSED}),
c AS (SELECT CAST(count(*) AS BIGINT) AS lines, CAST(count(*) FILTER (WHERE NOT good) AS BIGINT) AS bad_lines
  FROM ({PREDICTIONS})),
k AS (SELECT CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS positives,
  CAST(count(*) FILTER (WHERE label = 0) AS BIGINT) AS negatives FROM p),
w AS (SELECT sum(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0.0 END) AS wins
  FROM p a JOIN p b ON a.label = 1 AND b.label = 0)
SELECT c.lines, c.bad_lines, k.positives, k.negatives,
  CASE WHEN k.positives = 0 OR k.negatives = 0 THEN NULL ELSE w.wins / (k.positives * k.negatives) END AS auc
FROM c, k, w"""

JDBC_ROUNDTRIP_SQL = "SELECT city_id, city_name, city_level FROM cities"

REPLACE_PARTITION_SQL = f"""SELECT 20240315::BIGINT AS day, CAST(count(*) AS BIGINT) AS rows FROM ({ENRICHED})
UNION ALL SELECT 20240314, CAST(count(*) AS BIGINT) FROM ({ENRICHED.replace('2024031500 AND 2024031523',
                                                                          '2024031400 AND 2024031423')})"""

APPEND_PARTITION_SQL = f"SELECT 20240315::BIGINT AS day, CAST(2 * count(*) AS BIGINT) AS rows FROM ({ENRICHED})"

CREATE_PARTITIONED_TABLE_SQL = """SELECT CAST(d AS BIGINT) AS day FROM
  (VALUES (20240311), (20240312), (20240314), (20240315), (20240316), (20240317)) t(d)"""

WINDOW_COUNTS = """SELECT to_timestamp(floor(epoch(ts) / 30) * 30) AS window_start,
  to_timestamp(floor(epoch(ts) / 30) * 30 + 30) AS window_end, CAST(count(*) AS BIGINT) AS messages
FROM raw_actions WHERE action IN ('0X8A01', '0X8A02', '0X8A05') GROUP BY ALL"""

STREAM_ACTION_COUNTS_SQL = WINDOW_COUNTS

STREAM_COUNTS_RESTART_SQL = WINDOW_COUNTS


COHORT_FILTER_SQL = f"""SELECT DISTINCT u.user_id, u.gender, u.age, a.active_level
FROM ({VALID_SNAPSHOT}) u JOIN user_activity a ON u.user_id = a.user_id
WHERE a.day = 20240315 AND u.gender = 2 AND u.age BETWEEN 16 AND 18 AND a.active_level > 0.2"""

# Profile JSON: the cleaned (id, weight) list of one model of column {p}, empty when the list is
# missing, not a list, or holds an element without a numeric id and weight (ids truncate toward zero).
NUMERIC = "('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')"
ENTRIES = ("CASE WHEN json_valid({p}) AND json_type({p}::JSON) = 'OBJECT' "
           "AND json_type({p}::JSON, '$.{m}') = 'ARRAY' "
           "AND list_bool_and(list_transform(json_extract({p}, '$.{m}[*]'), lambda e: "
           f"COALESCE(json_type(e, '$.id') IN {NUMERIC} AND json_type(e, '$.weight') IN {NUMERIC} "
           "AND TRY_CAST(trunc(CAST(json_extract(e, '$.id') AS DOUBLE)) AS INTEGER) IS NOT NULL, FALSE))) "
           "IS NOT FALSE "
           "THEN list_transform(json_extract({p}, '$.{m}[*]'), lambda e: {{'id': CAST(trunc(CAST(json_extract(e, "
           "'$.id') AS DOUBLE)) AS INTEGER), 'weight': CAST(json_extract(e, '$.weight') AS DOUBLE)}}) "
           "ELSE []::STRUCT(id INTEGER, weight DOUBLE)[] END")

PROFILE_ENTRIES_SQL = " UNION ALL ".join(
    f"SELECT day, user_id, '{m}' AS model, {ENTRIES.format(p='profile', m=m)} AS entries FROM profiles"
    for m in ("channel_model", "channel_model_beta", "tag_model"))

LATEST = f"({LATEST_PROFILE_SQL})"


def _last_weight(entries: str, cid: str) -> str:
    return f"list_filter({entries}, lambda e: e.id = {cid})[-1].weight"


INTEREST_ROWS = (f"SELECT user_id, list_transform(range(71), lambda i: COALESCE("
                 f"list_filter({ENTRIES.format(p='profile', m='channel_model')}, lambda e: e.id = i)[-1].weight, 0.0))"
                 f" AS weights FROM {LATEST}")

INTEREST_TABLE_SQL = INTEREST_ROWS

SUB_IDS = ("(SELECT list(channel_id ORDER BY channel_id) FROM (SELECT DISTINCT channel_id FROM channel_catalog "
           "WHERE level = 2 AND day = 20240314 ORDER BY channel_id LIMIT 25))")

SUBINTEREST_ROWS = (f"SELECT * FROM (SELECT user_id, list_transform({SUB_IDS}, lambda x: COALESCE("
                    f"list_filter({ENTRIES.format(p='profile', m='channel_model_beta')}, lambda e: e.id = x)[-1].weight,"
                    f" 0.0)) AS weights FROM {LATEST}) WHERE list_bool_or(list_transform(weights, lambda v: v > 0))")

SUBINTEREST_TABLE_SQL = SUBINTEREST_ROWS

USERS_WITH_ANY_INTEREST_SQL = (
    "WITH s AS (SELECT list(channel_id) AS ids FROM (SELECT DISTINCT channel_id FROM channel_catalog "
    "WHERE level = 1 AND day = 20240314 ORDER BY channel_id LIMIT 25)) "
    f"SELECT DISTINCT user_id FROM {LATEST} l, s WHERE len(list_filter("
    f"{ENTRIES.format(p='l.profile', m='channel_model')}, lambda e: e.weight > 0 AND list_contains(s.ids, e.id))) > 0")

TAG_AFFINITY_COUNT_SQL = (
    "WITH t AS (SELECT COALESCE(list(DISTINCT tag_id), []) AS ids FROM item_tags WHERE tag_level = 1 "
    "AND day = 20240315) "
    f"SELECT user_id, CAST(len(list_filter({ENTRIES.format(p='l.profile', m='tag_model')}, "
    f"lambda e: list_contains(t.ids, e.id))) AS BIGINT) AS matches FROM {LATEST} l, t")

SMALLEST_CHANNEL = "(SELECT min(channel_id) FROM channel_catalog WHERE level = 1)"

AUDIENCE = ("SELECT DISTINCT user_id FROM (SELECT l.user_id, list_filter("
            f"{ENTRIES.format(p='l.profile', m='channel_model')}, lambda e: e.weight > 0) AS pos FROM {LATEST} l) "
            f"WHERE list_contains(list_transform(pos, lambda e: e.id), {SMALLEST_CHANNEL})")

RESTRICT_TO_AUDIENCE_SQL = f"SELECT * FROM ({ENRICHED}) WHERE user_id IN ({AUDIENCE})"

INTEREST_AUDIENCES_SQL = (
    "WITH seg AS (SELECT CAST(row_number() OVER (ORDER BY channel_id) AS INTEGER) AS segment, channel_id FROM ("
    "SELECT DISTINCT channel_id FROM channel_catalog WHERE level = 1 AND day = 20240314 ORDER BY channel_id LIMIT 6)), "
    f"p AS (SELECT user_id, {ENTRIES.format(p='profile', m='channel_model')} AS e FROM profiles "
    "WHERE day BETWEEN 20240309 AND 20240315) "
    "SELECT DISTINCT seg.segment, seg.channel_id, p.user_id FROM p, seg "
    f"WHERE {_last_weight('p.e', 'seg.channel_id')} > 0")

BREAKDOWN_GRID = ("SELECT * FROM (VALUES ('all', 'all'), ('gender', '1'), ('gender', '2'), ('age_band', '1-11'), "
                  "('age_band', '12-15'), ('age_band', '16-18'), ('age_band', '19-23'), ('age_band', '24-30'), "
                  "('age_band', '31-40'), ('age_band', '41-50'), ('city_level', '1'), ('city_level', '2'), "
                  "('city_level', '3'), ('city_level', '4'), ('city_level', '5')) g(dimension, value)")


def _breakdown(rows: str, distinct: bool, name: str) -> str:
    count = "count(DISTINCT v.user_id)" if distinct else "count(v.user_id)"
    return (f"WITH r AS ({rows}), v AS ("
            "SELECT 'all' AS dimension, 'all' AS value, user_id FROM r UNION ALL "
            "SELECT 'gender', CAST(gender AS VARCHAR), user_id FROM r UNION ALL "
            "SELECT 'age_band', age_band, user_id FROM r UNION ALL "
            "SELECT 'city_level', CAST(city_level AS VARCHAR), user_id FROM r) "
            f"SELECT g.dimension, g.value, CAST({count} AS BIGINT) AS {name} FROM ({BREAKDOWN_GRID}) g "
            "LEFT JOIN v ON g.dimension = v.dimension AND g.value = v.value GROUP BY g.dimension, g.value")


AUDIENCE_DEMOGRAPHICS_SQL = _breakdown(
    f"SELECT a.user_id, a.gender, a.age_band, c.city_level FROM ({RESTRICT_TO_AUDIENCE_SQL}) a "
    "LEFT JOIN cities c ON a.city_id = c.city_id", True, "users")

AUDIENCE_ACTIVITY_SQL = _breakdown(
    f"SELECT s.user_id, s.gender, s.age_band, c.city_level FROM ({LABELLED}) s LEFT JOIN cities c "
    f"ON s.city_id = c.city_id WHERE s.label = 1 AND s.user_id IN ({AUDIENCE})", False, "rows")


def _segment_means(rows: str, width: str, with_all: bool) -> str:
    codes = "(10), (20), (0), (1), (2), (3), (4), (5), (6)" if with_all else "(20), (0), (1), (2), (3), (4), (5), (6)"
    member = ("(s.segment = 10) OR (s.segment = 20 AND w > 0) OR (s.segment = 0 AND w = 0) "
              "OR (s.segment BETWEEN 1 AND 5 AND w > (s.segment - 1) / 10.0 AND w < s.segment / 10.0) "
              "OR (s.segment = 6 AND w > 0.5)")
    return (f"WITH r AS ({rows}), s AS (SELECT * FROM (VALUES {codes}) t(segment)), "
            f"m AS (SELECT s.segment, r.* FROM s JOIN r ON {member}), "
            f"pos AS (SELECT segment, i, avg(weights[i + 1]) AS a FROM m, range({width}) t(i) GROUP BY segment, i), "
            "agg AS (SELECT segment, list(a ORDER BY i) AS means FROM pos GROUP BY segment), "
            "n AS (SELECT segment, count(*) AS users FROM m GROUP BY segment) "
            "SELECT CAST(s.segment AS INTEGER) AS segment, CAST(COALESCE(n.users, 0) AS BIGINT) AS users, agg.means "
            "FROM s LEFT JOIN n ON s.segment = n.segment LEFT JOIN agg ON s.segment = agg.segment")


INTEREST_SEGMENT_MEANS_SQL = _segment_means(
    f"SELECT user_id, weights, weights[{SMALLEST_CHANNEL} + 1] AS w FROM ({INTEREST_ROWS})", "71", True)

SUBINTEREST_SEGMENT_MEANS_SQL = _segment_means(
    f"SELECT i.user_id, s.weights, i.weights[{SMALLEST_CHANNEL} + 1] AS w FROM ({INTEREST_ROWS}) i "
    f"JOIN ({SUBINTEREST_ROWS}) s ON i.user_id = s.user_id", "25", False)

CLUSTER_PROFILE_SQL = (
    f"WITH r AS (SELECT user_id, weights, CASE WHEN list_bool_and(list_transform(weights, lambda x: x = 0)) THEN -1 "
    f"ELSE list_position(weights, list_max(weights)) - 1 END AS cluster FROM ({INTEREST_ROWS})), "
    "pos AS (SELECT cluster, i, sum(weights[i + 1]) AS s, avg(weights[i + 1]) AS a, max(weights[i + 1]) AS mx, "
    "min(weights[i + 1]) AS mn FROM r, range(71) t(i) GROUP BY cluster, i) "
    "SELECT CAST(cluster AS INTEGER) AS cluster, 'sum' AS stat, list(s ORDER BY i) AS \"values\" FROM pos GROUP BY cluster "
    "UNION ALL SELECT CAST(cluster AS INTEGER), 'mean', list(a ORDER BY i) FROM pos GROUP BY cluster "
    "UNION ALL SELECT CAST(cluster AS INTEGER), 'max', list(mx ORDER BY i) FROM pos GROUP BY cluster "
    "UNION ALL SELECT CAST(cluster AS INTEGER), 'min', list(mn ORDER BY i) FROM pos GROUP BY cluster")

FIT_ONE_HOT_SQL = (
    f"WITH c AS ({ACTION_CONTEXT_SQL}), v AS (SELECT 'hour' AS \"column\", CAST(hour AS VARCHAR) AS value FROM c "
    "UNION ALL SELECT 'age_band', age_band FROM c UNION ALL SELECT 'algorithm_id', algorithm_id FROM c), "
    "n AS (SELECT \"column\", value, CAST(count(*) AS BIGINT) AS rows FROM v WHERE value IS NOT NULL GROUP BY ALL), "
    "r AS (SELECT *, CAST(row_number() OVER (PARTITION BY \"column\" ORDER BY rows DESC, value) - 1 AS INTEGER) AS idx"
    " FROM n) SELECT \"column\", value, rows, idx AS \"index\", CASE WHEN idx = max(idx) OVER (PARTITION BY \"column\")"
    " THEN NULL ELSE idx END AS slot FROM r")

PROFILE_MULTI_HOT_SQL = (
    "WITH vocab AS (SELECT channel_id, CAST(row_number() OVER (ORDER BY channel_id) - 1 AS INTEGER) AS position "
    "FROM (SELECT DISTINCT channel_id FROM channel_catalog WHERE day = 20240317 AND level = 1)), "
    f"l AS (SELECT user_id, {ENTRIES.format(p='profile', m='channel_model')} AS e FROM {LATEST}), "
    "x AS (SELECT user_id, u.k, u.e.id AS id, u.e.weight AS weight FROM l, "
    "unnest(list_transform(l.e, lambda v, k: {'k': k, 'e': v})) t(u)), "
    "last AS (SELECT * FROM x QUALIFY row_number() OVER (PARTITION BY user_id, id ORDER BY k DESC) = 1), "
    "kept AS (SELECT user_id, list({'index': v.position, 'value': weight} ORDER BY v.position) AS entries "
    "FROM last JOIN vocab v ON last.id = v.channel_id WHERE weight <> 0 GROUP BY user_id) "
    "SELECT l.user_id, COALESCE(kept.entries, []) AS entries FROM l LEFT JOIN kept ON l.user_id = kept.user_id")

# Names of the weekday block and the 36 scalars of the channel-vocabulary layout, in position order.
LAYOUT_FIXED_NAMES = (
    "weekday_sun", "weekday_mon", "weekday_tue", "weekday_wed", "weekday_thu", "weekday_fri", "weekday_sat",
    "hour", "is_weekend", "active_level", "gender", "age", "city_level", "user_read_time", "user_read_complete",
    "title_length", "cover_pics", "quality_score", "account_score", "item_read_complete", "item_read_time",
    "comments", "likes", "shares", "channel_click_rate", "channel_comment_rate", "channel_like_rate", "click_rate",
    "click_rate_g1", "click_rate_g2", "click_rate_1-11", "click_rate_12-15", "click_rate_16-18", "click_rate_19-23",
    "click_rate_24-30", "click_rate_31-40", "click_rate_41-50", "read_score", "click_score", "like_score",
    "comment_score", "health_score", "res_score")

FEATURE_NAMES_SQL = (
    "WITH fixed AS (SELECT * FROM (VALUES "
    + ", ".join(f"({i}, '{n}')" for i, n in enumerate(LAYOUT_FIXED_NAMES))
    + ") t(position, name)), "
    "ch AS (SELECT channel_id, row_number() OVER (ORDER BY channel_id) - 1 AS p FROM "
    "(SELECT DISTINCT channel_id FROM channel_catalog WHERE day = 20240317 AND level = 1)), "
    "sub AS (SELECT channel_id, row_number() OVER (ORDER BY channel_id) - 1 AS p FROM "
    "(SELECT DISTINCT channel_id FROM channel_catalog WHERE day = 20240317 AND level = 2)), "
    "n AS (SELECT (SELECT count(*) FROM ch) AS n1, (SELECT count(*) FROM sub) AS n2) "
    "SELECT CAST(position AS INTEGER) AS position, name FROM ("
    "SELECT position, name FROM fixed "
    f"UNION ALL SELECT {len(LAYOUT_FIXED_NAMES)} + p, 'user_channel_' || channel_id FROM ch "
    f"UNION ALL SELECT {len(LAYOUT_FIXED_NAMES)} + n1 + p, 'user_subchannel_' || channel_id FROM sub, n "
    f"UNION ALL SELECT {len(LAYOUT_FIXED_NAMES)} + n1 + n2 + p, 'item_channel_' || channel_id FROM ch, n "
    f"UNION ALL SELECT {len(LAYOUT_FIXED_NAMES)} + 2 * n1 + n2 + p, 'item_subchannel_' || channel_id FROM sub, n)")

WEEK_ENRICHED = """SELECT CAST(a.hour_key // 100 AS BIGINT) AS day, a.hour_key, a.item_id, a.action FROM raw_actions a
JOIN (SELECT DISTINCT * FROM users WHERE month_key = 202402 AND gender > 0 AND age > 0 AND age < 51
  AND login_count > 0) u ON a.user_id = u.user_id
WHERE a.hour_key BETWEEN 2024031100 AND 2024031723 AND a.action IN ('0X8A01', '0X8A02')"""

CHANNEL_CTR_BY_HOUR_SQL = f"""WITH e AS ({WEEK_ENRICHED}),
t AS (SELECT TRY_CAST(trim(item_id) AS BIGINT) AS item_id, tag_id AS channel_id, min(day) AS first_day
  FROM item_tags WHERE tag_level = 16 GROUP BY ALL)
SELECT * , clicks / exposures AS rate FROM (
  SELECT t.channel_id, CAST(e.hour_key % 100 AS INTEGER) AS hour,
    CAST(count(*) FILTER (WHERE action = '0X8A02') AS BIGINT) AS clicks,
    CAST(count(*) FILTER (WHERE action = '0X8A01') AS BIGINT) AS exposures
  FROM e JOIN t ON e.item_id = t.item_id AND t.first_day <= e.day GROUP BY ALL)
WHERE clicks > 0 AND exposures > 0"""

ITEM_FRESHNESS_CTR_SQL = f"""WITH e AS ({WEEK_ENRICHED}),
f AS (SELECT item_id, min(day) AS first_day FROM item_features GROUP BY item_id)
SELECT *, clicks / exposures AS rate FROM (
  SELECT CAST(date_diff('day', strptime(CAST(f.first_day AS VARCHAR), '%Y%m%d'),
                        strptime(CAST(e.day AS VARCHAR), '%Y%m%d')) AS INTEGER) AS age_days,
    CAST(count(*) FILTER (WHERE action = '0X8A02') AS BIGINT) AS clicks,
    CAST(count(*) FILTER (WHERE action = '0X8A01') AS BIGINT) AS exposures
  FROM e JOIN f ON e.item_id = f.item_id GROUP BY ALL)
WHERE clicks > 0 AND exposures > 0"""

USER_ENGAGEMENT_COHORTS_SQL = f"""WITH e AS ({ENRICHED}),
a AS (SELECT DISTINCT user_id, CASE WHEN active_level < 0.5 THEN 0 WHEN active_level < 1 THEN 1
  WHEN active_level >= 9 THEN 10 ELSE CAST(floor(active_level) AS INTEGER) + 1 END AS bin
  FROM user_activity WHERE day = 20240315 AND active_level IS NOT NULL),
b AS (SELECT a.bin, CAST(count(DISTINCT e.user_id) AS BIGINT) AS users,
  CAST(count(*) FILTER (WHERE action = '0X8A02') AS BIGINT) AS clicks,
  CAST(count(*) FILTER (WHERE action = '0X8A01') AS BIGINT) AS exposures,
  count(*) FILTER (WHERE action = '0X8A05') AS label_exposures
  FROM e JOIN a ON e.user_id = a.user_id WHERE e.action IN ('0X8A01', '0X8A02', '0X8A05') GROUP BY a.bin)
SELECT CAST(bin AS INTEGER) AS bin, users, clicks, exposures,
  CASE WHEN exposures = 0 THEN NULL ELSE clicks / exposures END AS click_rate,
  CASE WHEN sum(label_exposures) OVER () = 0 THEN NULL
       ELSE label_exposures / sum(label_exposures) OVER () END AS label_exposure_share FROM b"""

SOURCE_ACCOUNT_CTR_SQL = f"""WITH e AS ({WEEK_ENRICHED}),
o AS (SELECT DISTINCT item_id, source_id FROM item_features),
q AS (SELECT source_id, avg(quality_score) AS mean_quality FROM item_features
  WHERE day BETWEEN 20240311 AND 20240317 GROUP BY source_id),
c AS (SELECT o.source_id, CAST(count(DISTINCT e.item_id) AS BIGINT) AS items,
  CAST(count(*) FILTER (WHERE action = '0X8A02') AS BIGINT) AS clicks,
  CAST(count(*) FILTER (WHERE action = '0X8A01') AS BIGINT) AS exposures
  FROM e JOIN o ON e.item_id = o.item_id GROUP BY o.source_id)
SELECT c.source_id, items, clicks, exposures, clicks / exposures AS rate, q.mean_quality
FROM c LEFT JOIN q ON c.source_id = q.source_id WHERE clicks > 0 AND exposures > 0"""

CHANNEL_RATE_ANOMALIES_SQL = f"""WITH e AS ({WEEK_ENRICHED}),
t AS (SELECT TRY_CAST(trim(item_id) AS BIGINT) AS item_id, tag_id AS channel_id, min(day) AS first_day
  FROM item_tags WHERE tag_level = 16 GROUP BY ALL),
c AS (SELECT t.channel_id, e.hour_key, CAST(count(*) FILTER (WHERE action = '0X8A02') AS BIGINT) AS clicks,
  CAST(count(*) FILTER (WHERE action = '0X8A01') AS BIGINT) AS exposures
  FROM e JOIN t ON e.item_id = t.item_id AND t.first_day <= e.day GROUP BY ALL),
r AS (SELECT *, clicks / exposures AS rate FROM c WHERE clicks > 0 AND exposures > 0),
s AS (SELECT *, avg(rate) OVER (PARTITION BY channel_id) AS mean_rate,
  stddev_samp(rate) OVER (PARTITION BY channel_id) AS sd_rate FROM r)
SELECT channel_id, hour_key, clicks, exposures, rate, mean_rate, sd_rate,
  (rate - mean_rate) / sd_rate AS z FROM s WHERE sd_rate > 0 AND abs((rate - mean_rate) / sd_rate) > 3.0"""

ATTRIBUTE_CLICKS_SQL = """WITH c AS (SELECT user_id, item_id, ts FROM raw_actions WHERE action = '0X8A02'),
x AS (SELECT DISTINCT user_id, item_id, ts FROM raw_actions WHERE action IN ('0X8A01', '0X8A05') AND user_id <> 0)
SELECT c.user_id, c.item_id, c.ts AS clicked_at, x.ts AS exposed_at, (epoch_us(c.ts) - epoch_us(x.ts)) / 1e6 AS wait_seconds
FROM c ASOF LEFT JOIN x ON c.user_id = x.user_id AND c.item_id = x.item_id AND c.ts >= x.ts"""

STRATEGY_EXPERIMENT_SQL = """WITH e AS (SELECT a.user_id, a.action, a.strategy_id FROM raw_actions a
  JOIN (SELECT DISTINCT * FROM users WHERE month_key = 202402 AND gender > 0 AND age > 0 AND age < 51
    AND login_count > 0) u ON a.user_id = u.user_id
  WHERE a.hour_key BETWEEN 2024031100 AND 2024031723 AND a.action IN ('0X8A01', '0X8A02')),
t AS (SELECT user_id, action, unnest(list_distinct(regexp_split_to_array(strategy_id, '\\s+'))) AS token FROM e
  WHERE strategy_id IS NOT NULL),
r AS (SELECT token, user_id, count(*) FILTER (WHERE action = '0X8A02') AS c, count(*) FILTER (WHERE action = '0X8A01') AS e
  FROM t WHERE token <> '' GROUP BY ALL),
s AS (SELECT token, count(*) AS n, sum(c) AS clicks, sum(e) AS exposures FROM r GROUP BY token)
SELECT token, CAST(n AS BIGINT) AS readers, CAST(clicks AS BIGINT) AS clicks, CAST(exposures AS BIGINT) AS exposures,
  clicks / exposures AS rate,
  CASE WHEN n > 1 THEN sqrt(n / (n - 1) * (SELECT sum(pow(r.c - clicks / exposures * r.e, 2)) FROM r WHERE r.token = s.token))
    / exposures END AS std_error
FROM s WHERE clicks > 0 AND exposures > 0"""

LOAD_USER_DIRECTORY_SQL = """SELECT DISTINCT u.* FROM users u
WHERE month_key = (SELECT max(month_key) FROM users n WHERE n.user_id = u.user_id)"""

PREDICTION_CALIBRATION_SQL = f"""WITH p AS ({PARSED}), b AS (SELECT CAST(range AS INTEGER) AS bin FROM range(10))
SELECT bin, CAST(count(score) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS clicks,
  avg(score) AS mean_score,
  CASE WHEN count(score) > 0 THEN count(*) FILTER (WHERE label = 1) / count(score) END AS click_rate
FROM b LEFT JOIN p ON score >= CAST('0.' || bin AS DOUBLE)
  AND CASE WHEN bin = 9 THEN score <= 1 ELSE score < CAST('0.' || (bin + 1) AS DOUBLE) END
GROUP BY bin"""

CLICK_RATE_BY_INTEREST_SQL = f"""WITH e AS ({ENRICHED}),
ch AS (SELECT DISTINCT item_id, channel_id FROM ({ITEM_CHANNELS})),
pr AS (SELECT user_id, {ENTRIES.format(p='profile', m='channel_model')} AS entries
  FROM ({LATEST_PROFILE_SQL.replace('20240315', '20240314')})),
w AS (SELECT e.action, CASE WHEN pr.user_id IS NULL THEN NULL
    ELSE COALESCE({_last_weight('pr.entries', 'ch.channel_id')}, 0) END AS weight
  FROM e JOIN ch ON e.item_id = ch.item_id LEFT JOIN pr ON e.user_id = pr.user_id),
b AS (SELECT action, CASE WHEN weight IS NULL THEN -1 WHEN weight <= 0 THEN 0 WHEN weight < 0.1::DOUBLE THEN 1
  WHEN weight < 0.2::DOUBLE THEN 2 WHEN weight < 0.3::DOUBLE THEN 3 WHEN weight < 0.4::DOUBLE THEN 4
  WHEN weight < 0.5::DOUBLE THEN 5 ELSE 6 END AS band FROM w),
c AS (SELECT CAST(k.range AS INTEGER) AS band, CAST(count(*) FILTER (WHERE action = '0X8A02') AS BIGINT) AS clicks,
  CAST(count(*) FILTER (WHERE action = '0X8A01') AS BIGINT) AS exposures
  FROM range(-1, 7) k LEFT JOIN b ON b.band = k.range GROUP BY ALL)
SELECT band, clicks, exposures, CASE WHEN exposures > 0 THEN clicks / exposures END AS rate FROM c"""

STREAM_INGEST_ACTIONS_SQL = """SELECT CAST(strftime(ts AT TIME ZONE 'UTC', '%Y%m%d') AS BIGINT) AS day, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE CAST(strftime(ts AT TIME ZONE 'UTC', '%Y%m%d%H') AS BIGINT) < hour_key) AS BIGINT) AS late
FROM (SELECT DISTINCT * FROM raw_actions) GROUP BY ALL"""

ITEM_CTR_DECAY_BY_CHANNEL_SQL = f"""WITH e AS ({WEEK_ENRICHED}),
f AS (SELECT item_id, min(day) AS born FROM item_features GROUP BY item_id),
c AS (SELECT e.day, f.born, e.action, t.channel_id FROM e JOIN f ON e.item_id = f.item_id AND f.born <= e.day
  JOIN (SELECT TRY_CAST(trim(item_id) AS BIGINT) AS item_id, tag_id AS channel_id, min(day) AS tagged FROM item_tags
    WHERE tag_level = 16 GROUP BY ALL) t ON t.item_id = e.item_id AND t.tagged <= e.day)
SELECT *, clicks / exposures AS rate FROM (
  SELECT channel_id, CAST(date_diff('day', strptime(CAST(born AS VARCHAR), '%Y%m%d'), strptime(CAST(day AS VARCHAR), '%Y%m%d'))
      AS INTEGER) AS age_days,
    CAST(count(*) FILTER (WHERE action = '0X8A02') AS BIGINT) AS clicks,
    CAST(count(*) FILTER (WHERE action = '0X8A01') AS BIGINT) AS exposures FROM c GROUP BY ALL)
WHERE clicks > 0 AND exposures > 0"""

READER_SESSIONS_SQL = """WITH a AS (SELECT user_id, ts, action, item_id,
  COALESCE(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > INTERVAL 30 MINUTE, TRUE) AS begins
  FROM raw_actions WHERE user_id <> 0 AND action IN ('0X8A01', '0X8A02', '0X8A05', '0X8A07', '0X8A09')),
s AS (SELECT *, max(CASE WHEN begins THEN ts END) OVER (PARTITION BY user_id ORDER BY ts) AS started_at FROM a)
SELECT user_id, started_at, max(ts) AS ended_at, count(*) AS actions, count(*) FILTER (WHERE action = '0X8A02') AS clicks,
  count(DISTINCT item_id) FILTER (WHERE action = '0X8A02') AS articles
FROM s GROUP BY user_id, started_at"""

HISTORY_FEATURES_SQL = f"""WITH s AS (SELECT row_number() OVER () AS n, user_id, item_id, hour_key, label FROM ({LABELLED})),
h AS (SELECT user_id, item_id, action, strptime(CAST(hour_key AS VARCHAR), '%Y%m%d%H') AS at FROM raw_actions
  WHERE action IN ('0X8A01', '0X8A02', '0X8A05')),
t AS (SELECT *, strptime(CAST(hour_key AS VARCHAR), '%Y%m%d%H') AS at FROM s),
u AS (SELECT t.n, count(*) FILTER (WHERE action = '0X8A02') AS clicks, count(*) FILTER (WHERE action = '0X8A01') AS exposures,
    count(*) FILTER (WHERE action <> '0X8A02' AND h.item_id = t.item_id) AS seen
  FROM t JOIN h ON h.user_id = t.user_id AND h.at < t.at AND h.at >= t.at - INTERVAL 72 HOUR GROUP BY t.n),
i AS (SELECT t.n, count(*) FILTER (WHERE action = '0X8A02') AS clicks, count(*) FILTER (WHERE action = '0X8A01') AS exposures
  FROM t JOIN h ON h.item_id = t.item_id AND h.at < t.at AND h.at >= t.at - INTERVAL 72 HOUR GROUP BY t.n)
SELECT s.user_id, s.item_id, s.hour_key, s.label, COALESCE(u.clicks, 0) AS user_clicks, COALESCE(u.exposures, 0) AS user_exposures,
  COALESCE(i.clicks, 0) AS item_clicks, COALESCE(i.exposures, 0) AS item_exposures, COALESCE(u.seen, 0) AS seen
FROM s LEFT JOIN u ON u.n = s.n LEFT JOIN i ON i.n = s.n"""

BUILD_INTEREST_PROFILES_SQL = """WITH t AS (SELECT DISTINCT TRY_CAST(trim(item_id) AS BIGINT) AS item_id, tag_id AS id,
  CASE tag_level WHEN 16 THEN 'channel_model' WHEN 17 THEN 'channel_model_beta' ELSE 'tag_model' END AS model
  FROM item_tags WHERE tag_level IN (1, 2, 3, 16, 17) AND day <= 20240317),
p AS (SELECT user_id, model, id, count(*) AS clicks FROM raw_actions JOIN t USING (item_id)
  WHERE action = '0X8A02' AND user_id <> 0 AND hour_key BETWEEN 2024031100 AND 2024031723 GROUP BY ALL)
SELECT user_id, model, id, clicks, clicks / sum(clicks) OVER (PARTITION BY user_id, model) AS weight FROM p"""
