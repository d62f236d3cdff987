"""Independent SQL statements of what the main queries return, for DuckDB.

Each constant is a complete DuckDB query over the input tables registered as
views under their own names (access_log, ip_ranges, agent_dictionary,
topic_rules, dim_lines).  They restate the warehouse chain in plain SQL, one
CTE per layer, so tests can compare the Spark plans against a second,
straightforward formulation.  Columns are cast to the Spark result types.
"""

# The shared chain: positions -> parsed -> detail -> clean -> dimensions -> fact.
WAREHOUSE_CHAIN = r"""
WITH positions AS (
    SELECT file_name, line_no, line FROM (
        SELECT *, row_number() OVER (PARTITION BY file_name, line_no ORDER BY batch_id, received_at, line NULLS LAST) AS rn
        FROM access_log) WHERE rn = 1
),
lines AS (
    SELECT file_name, line_no, line,
        coalesce(regexp_full_match(line,
            '(\S+)\s+(\S+)\s+\[(.+)\]\s+"(.+)"\s+(\d+)\s+(\d+)\s+"(.+)"\s+"(.+)"'), false) AS layout_ok,
        regexp_extract(line,
            '^(\S+)\s+(\S+)\s+\[(.+)\]\s+"(.+)"\s+(\d+)\s+(\d+)\s+"(.+)"\s+"(.+)"$',
            ['ip', 'sessionid', 'time_raw', 'request', 'status', 'sent_bytes', 'referer', 'user_agent']) AS g
    FROM positions
),
parsed AS (
    SELECT file_name, line_no, g.ip, g.sessionid, g.time_raw, g.request, g.status, g.sent_bytes, g.referer,
        g.user_agent,
        CASE WHEN regexp_full_match(g.time_raw, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN try_strptime(g.time_raw, '%Y-%m-%d %H:%M:%S') END AS time
    FROM lines WHERE layout_ok
),
ranges AS (
    SELECT line_no, lo, hi, district FROM (
        SELECT line_no, t[3] AS district,
            CASE WHEN regexp_full_match(t[1], '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
                  AND list_max(list_transform(string_split(t[1], '.'), lambda x: TRY_CAST(x AS BIGINT))) <= 255
                 THEN list_reduce(list_transform(string_split(t[1], '.'), lambda x: TRY_CAST(x AS BIGINT)), lambda a, b: a * 256 + b) END AS lo,
            CASE WHEN regexp_full_match(t[2], '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
                  AND list_max(list_transform(string_split(t[2], '.'), lambda x: TRY_CAST(x AS BIGINT))) <= 255
                 THEN list_reduce(list_transform(string_split(t[2], '.'), lambda x: TRY_CAST(x AS BIGINT)), lambda a, b: a * 256 + b) END AS hi
        FROM (SELECT line_no, regexp_split_to_array(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS t
              FROM ip_ranges)
        WHERE len(t) >= 3)
    WHERE lo IS NOT NULL AND hi IS NOT NULL
),
ip_numbers AS (
    SELECT ip,
        CASE WHEN regexp_full_match(ip, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
              AND list_max(list_transform(string_split(ip, '.'), lambda x: TRY_CAST(x AS BIGINT))) <= 255
             THEN list_reduce(list_transform(string_split(ip, '.'), lambda x: TRY_CAST(x AS BIGINT)), lambda a, b: a * 256 + b) END AS ip_num
    FROM (SELECT DISTINCT ip FROM parsed)
),
ip_districts AS (
    SELECT n.ip, n.ip_num,
        (SELECT arg_min(r.district, r.lo * 100000 + r.line_no) FROM ranges r
         WHERE r.lo <= r.hi AND r.lo <= n.ip_num AND n.ip_num <= r.hi) AS range_district
    FROM ip_numbers n
),
detail AS (
    SELECT p.*, CAST(p.time AS DATE) AS date, substr(p.time_raw, 1, 4) AS year, substr(p.time_raw, 6, 2) AS month,
        substr(p.time_raw, 9, 2) AS day, CAST(substr(p.time_raw, 12, 2) AS INTEGER) AS hour,
        coalesce(d.range_district, p.ip) AS district, d.range_district IS NOT NULL AS district_matched,
        CASE WHEN p.referer LIKE '_%baidu%_' THEN 'baidu' WHEN p.referer LIKE '_%google%_' THEN 'google'
             WHEN p.referer LIKE '_%weibo%_' THEN 'weibo' WHEN p.referer LIKE '_%100rmb%_' THEN '100rmb'
             WHEN p.referer LIKE '_%blog%_' THEN 'blog' WHEN p.referer LIKE '_%cnodejs%_' THEN 'cnodejs'
             WHEN p.referer LIKE '_%weixin%_' THEN 'weixin' WHEN p.referer LIKE '_%duowan%_' THEN 'duowan'
             WHEN p.referer LIKE '_%cloud%_' THEN 'cloud' ELSE 'other' END AS source
    FROM parsed p JOIN ip_districts d USING (ip)
    WHERE p.time IS NOT NULL
),
dictionary AS (
    SELECT line_no,
        regexp_replace(CASE WHEN starts_with(t, 'User-Agent:') THEN substr(t, 12) ELSE t END, '^\s+|\s+$', '', 'g') AS user_agent,
        CASE WHEN starts_with(t, 'User-Agent:') THEN '移动端' WHEN starts_with(t, 'DNS') THEN '开启域名监控'
             ELSE 'PC端' END AS device
    FROM (SELECT line_no, replace(coalesce(line, ''), '"', '') AS t FROM agent_dictionary)
),
agent_winners AS (
    SELECT user_agent, arg_min(device, line_no) AS device FROM dictionary GROUP BY user_agent
),
rules AS (
    SELECT line_no, t[1] AS topic, t[2] AS prefix
    FROM (SELECT line_no, regexp_split_to_array(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS t
          FROM topic_rules)
    WHERE len(t) >= 2 AND t[1] <> ''
),
request_paths AS (
    SELECT request, nullif(regexp_split_to_array(request, '\s+')[2], '') AS path
    FROM (SELECT DISTINCT request FROM detail)
),
request_topics AS (
    SELECT q.request, q.path,
        (SELECT arg_max(r.topic, r.line_no) FROM rules r WHERE starts_with(q.path, r.prefix)) AS rule_topic
    FROM request_paths q
),
clean AS (
    SELECT d.file_name, d.line_no, d.ip, d.district, d.sessionid, d.time, d.date, d.year, d.month, d.day, d.hour,
        d.referer, d.request, coalesce(w.device, d.user_agent) AS device, coalesce(t.rule_topic, d.request) AS topic,
        d.user_agent, t.path, d.district_matched, w.device IS NOT NULL AS device_matched,
        t.rule_topic IS NOT NULL AS topic_matched
    FROM detail d
    LEFT JOIN agent_winners w ON w.user_agent = d.user_agent
    JOIN request_topics t ON t.request = d.request
    WHERE TRY_CAST(d.status AS INTEGER) < 400
),
entries AS (
    SELECT DISTINCT
        CASE file WHEN 'source.dat' THEN 'source' WHEN 'topic.dat' THEN 'topic' WHEN 'pcormove.dat' THEN 'device'
                  WHEN 'location.dat' THEN 'location' END AS dimension,
        CAST(regexp_extract(line, '^\s*([0-9]+)\s+(.*?)\s*$', 1) AS INTEGER) AS id,
        regexp_extract(line, '^\s*([0-9]+)\s+(.*?)\s*$', 2) AS label
    FROM dim_lines
    WHERE regexp_full_match(line, '\s*[0-9]+\s+.*?\s*')
      AND file IN ('source.dat', 'topic.dat', 'pcormove.dat', 'location.dat')
      AND regexp_extract(line, '^\s*([0-9]+)\s+(.*?)\s*$', 2) <> ''
),
time_dim AS (
    SELECT CAST(row_number() OVER (ORDER BY year, month, day, hour) AS INTEGER) AS id, year, month, day, hour
    FROM (SELECT DISTINCT year, month, day, hour FROM clean)
),
fact AS (
    SELECT c.file_name, c.line_no, c.ip, c.sessionid, c.time, l.id AS location_id, v.id AS device_id,
        tp.id AS topic_id,
        CAST(CASE WHEN c.referer = '-' THEN 1 WHEN contains(c.referer, 'baidu') THEN 2
             WHEN contains(c.referer, 'google') THEN 3 WHEN contains(c.referer, 'weibo') THEN 4
             WHEN contains(c.referer, '100rmb') THEN 5 WHEN contains(c.referer, 'blog') THEN 6
             WHEN contains(c.referer, 'cnodejs') THEN 7 WHEN contains(c.referer, 'weixin') THEN 8
             WHEN contains(c.referer, 'duowan') THEN 9 WHEN contains(c.referer, 'cloud') THEN 10 ELSE 0 END
             AS INTEGER) AS source_id,
        td.id AS time_id, c.year, c.month, c.day, c.date, c.path
    FROM clean c
    LEFT JOIN (SELECT id, label FROM entries WHERE dimension = 'location') l ON l.label = c.district
    LEFT JOIN (SELECT id, label FROM entries WHERE dimension = 'device') v ON v.label = c.device
    LEFT JOIN (SELECT id, label FROM entries WHERE dimension = 'topic') tp ON tp.label = c.topic
    LEFT JOIN time_dim td ON td.year = c.year AND td.month = c.month AND td.day = c.day AND td.hour = c.hour
),
ordered_hits AS (
    SELECT *, epoch_ms(time) - lag(epoch_ms(time)) OVER (PARTITION BY sessionid ORDER BY time) AS gap
    FROM clean
),
sessionized AS (
    SELECT *, CAST(sum(CASE WHEN gap IS NULL OR gap >= 1860000 THEN 1 ELSE 0 END)
                   OVER (PARTITION BY sessionid ORDER BY time RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                   AS INTEGER) AS visit_no
    FROM ordered_hits
),
visits AS (
    SELECT sessionid, visit_no, min(time) AS start_time, max(time) AS end_time,
        CAST(count(*) AS INTEGER) AS step_length, epoch_ms(max(time)) - epoch_ms(min(time)) AS duration_ms
    FROM sessionized GROUP BY sessionid, visit_no
)
"""


def _with_chain(select: str) -> str:
    return WAREHOUSE_CHAIN + select


INGEST_ACCESS_LOG = _with_chain("""
SELECT file_name, line_no, ip, sessionid, time_raw, request, status, sent_bytes, referer, user_agent FROM parsed
""")

REJECTED_LOG_LINES = _with_chain("""
SELECT l.file_name, l.line_no, l.line, CASE WHEN NOT l.layout_ok THEN 'layout' ELSE 'bad_time' END AS reason
FROM lines l LEFT JOIN parsed p ON p.file_name = l.file_name AND p.line_no = l.line_no
WHERE NOT l.layout_ok OR p.time IS NULL
""")

ENRICH_ACCESS_DETAIL = _with_chain("""
SELECT file_name, line_no, ip, sessionid, time_raw, request, status, sent_bytes, referer, user_agent, time, date,
    year, month, day, hour, district, source FROM detail
""")

CLEAN_ACCESS_DETAIL = _with_chain("""
SELECT file_name, line_no, ip, district, sessionid, time, date, year, month, day, hour, referer, request, device,
    topic FROM clean
""")

LOAD_STAR_FACT = _with_chain("""
SELECT file_name, line_no, ip, sessionid, time, location_id, device_id, topic_id, source_id, time_id, year, month,
    day FROM fact
""")

BUILD_TIME_DIMENSION = _with_chain("SELECT id, year, month, day, hour FROM time_dim")

PARSE_IP_RANGES = _with_chain("SELECT CAST(line_no AS INTEGER) AS line_no, lo, hi, district FROM ranges")

PARSE_AGENT_DICTIONARY = _with_chain("SELECT CAST(line_no AS INTEGER) AS line_no, user_agent, device FROM dictionary")

PARSE_TOPIC_RULES = _with_chain("SELECT CAST(line_no AS INTEGER) AS line_no, topic, prefix FROM rules")

LOAD_DIMENSION_FILES = _with_chain("SELECT dimension, id, label FROM entries")

IP_TO_NUMBER = _with_chain("""
SELECT n.ip, n.ip_num, count(*) AS hits FROM parsed p JOIN ip_numbers n USING (ip) GROUP BY n.ip, n.ip_num
""")

GEOLOCATE_HITS = _with_chain("""
SELECT d.ip, coalesce(d.range_district, d.ip) AS district, d.range_district IS NOT NULL AS matched, count(*) AS hits
FROM parsed p JOIN ip_districts d USING (ip) GROUP BY ALL
""")

CLASSIFY_DEVICES = _with_chain("""
SELECT p.user_agent, coalesce(w.device, p.user_agent) AS device, w.device IS NOT NULL AS matched, count(*) AS hits
FROM parsed p LEFT JOIN agent_winners w USING (user_agent) GROUP BY ALL
""")

CLASSIFY_TOPICS = _with_chain("""
SELECT p.request, nullif(regexp_split_to_array(p.request, '\\s+')[2], '') AS path,
    coalesce((SELECT arg_max(r.topic, r.line_no) FROM rules r
              WHERE starts_with(nullif(regexp_split_to_array(p.request, '\\s+')[2], ''), r.prefix)), p.request) AS topic,
    (SELECT count(*) FROM rules r
     WHERE starts_with(nullif(regexp_split_to_array(p.request, '\\s+')[2], ''), r.prefix)) > 0 AS matched,
    count(*) AS hits
FROM parsed p GROUP BY p.request
""")

REFERER_SOURCES = _with_chain("""
SELECT referer,
    CASE WHEN referer LIKE '_%baidu%_' THEN 'baidu' WHEN referer LIKE '_%google%_' THEN 'google'
         WHEN referer LIKE '_%weibo%_' THEN 'weibo' WHEN referer LIKE '_%100rmb%_' THEN '100rmb'
         WHEN referer LIKE '_%blog%_' THEN 'blog' WHEN referer LIKE '_%cnodejs%_' THEN 'cnodejs'
         WHEN referer LIKE '_%weixin%_' THEN 'weixin' WHEN referer LIKE '_%duowan%_' THEN 'duowan'
         WHEN referer LIKE '_%cloud%_' THEN 'cloud' ELSE 'other' END AS source_label,
    CAST(CASE WHEN referer = '-' THEN 1 WHEN contains(referer, 'baidu') THEN 2 WHEN contains(referer, 'google') THEN 3
         WHEN contains(referer, 'weibo') THEN 4 WHEN contains(referer, '100rmb') THEN 5
         WHEN contains(referer, 'blog') THEN 6 WHEN contains(referer, 'cnodejs') THEN 7
         WHEN contains(referer, 'weixin') THEN 8 WHEN contains(referer, 'duowan') THEN 9
         WHEN contains(referer, 'cloud') THEN 10 ELSE 0 END AS INTEGER) AS source_id,
    count(*) AS hits
FROM parsed GROUP BY referer
""")


def _views(dimension: str, key: str, label: str) -> str:
    return _with_chain(f"""
SELECT e.label AS {label}, CAST(count(*) AS BIGINT) AS sum_pv
FROM fact f JOIN entries e ON e.dimension = '{dimension}' AND e.id = f.{key}
GROUP BY e.label
""")


VIEWS_BY_DEVICE = _views("device", "device_id", "device")
VIEWS_BY_TOPIC = _views("topic", "topic_id", "topic")
VIEWS_BY_LOCATION = _views("location", "location_id", "location")
VIEWS_BY_SOURCE = _views("source", "source_id", "source")

VIEWS_BY_HOUR = _with_chain("""
SELECT t.hour, CAST(count(*) AS BIGINT) AS sum_pv FROM fact f JOIN time_dim t ON t.id = f.time_id
GROUP BY t.hour ORDER BY t.hour
""")

TOP_TOPICS = _with_chain("""
SELECT topic, sum_pv, rank FROM (
    SELECT e.label AS topic, CAST(count(*) AS BIGINT) AS sum_pv,
        CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS rank,
        row_number() OVER (ORDER BY count(*) DESC, e.label) AS pos
    FROM fact f JOIN entries e ON e.dimension = 'topic' AND e.id = f.topic_id GROUP BY e.label)
WHERE pos <= 3
""")

TOP_HOURS = _with_chain("""
SELECT hour, sum_pv, rank FROM (
    SELECT t.hour, CAST(count(*) AS BIGINT) AS sum_pv, CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS rank,
        row_number() OVER (ORDER BY count(*) DESC, t.hour) AS pos
    FROM fact f JOIN time_dim t ON t.id = f.time_id GROUP BY t.hour)
WHERE pos <= 3
""")

TOP_TOPICS_DAILY = _with_chain("""
SELECT date, topic, sum_pv, rank FROM (
    SELECT f.date, e.label AS topic, CAST(count(*) AS BIGINT) AS sum_pv,
        CAST(rank() OVER (PARTITION BY f.date ORDER BY count(*) DESC) AS INTEGER) AS rank,
        row_number() OVER (PARTITION BY f.date ORDER BY count(*) DESC, e.label) AS pos
    FROM fact f JOIN entries e ON e.dimension = 'topic' AND e.id = f.topic_id GROUP BY f.date, e.label)
WHERE pos <= 3
""")

COUNT_HITS = _with_chain("SELECT count(*) AS cnt FROM fact")

COUNT_BY_DIMENSION_OUTER = _with_chain("""
SELECT d.dimension, e.label, count(e.label) AS cnt
FROM fact f
CROSS JOIN (VALUES ('device'), ('topic'), ('location'), ('source')) d(dimension)
LEFT JOIN entries e ON e.dimension = d.dimension AND e.id = CASE d.dimension WHEN 'device' THEN f.device_id
    WHEN 'topic' THEN f.topic_id WHEN 'location' THEN f.location_id ELSE f.source_id END
GROUP BY d.dimension, e.label
""")

COUNT_BY_DIMENSION = _with_chain("""
SELECT 'device' AS dimension, e.label, count(*) AS cnt FROM fact f JOIN entries e ON e.dimension = 'device'
    AND e.id = f.device_id GROUP BY e.label
UNION ALL
SELECT 'topic', e.label, count(*) FROM fact f JOIN entries e ON e.dimension = 'topic' AND e.id = f.topic_id
GROUP BY e.label
""")

DAILY_PAGE_VIEWS = _with_chain("""
SELECT c.date, c.views, coalesce(v.started, 0) AS visits_started
FROM (SELECT date, count(*) AS views FROM clean GROUP BY date) c
LEFT JOIN (SELECT CAST(start_time AS DATE) AS date, count(*) AS started FROM visits GROUP BY 1) v USING (date)
""")

HOURLY_PAGE_VIEWS = _with_chain("SELECT date, hour, count(*) AS views FROM clean GROUP BY date, hour")

DAILY_TOPIC_VIEWS = _with_chain("""
SELECT f.date, e.label AS topic, CAST(count(*) AS BIGINT) AS sum_pv
FROM fact f JOIN entries e ON e.dimension = 'topic' AND e.id = f.topic_id GROUP BY f.date, e.label
""")

DAILY_UNIQUE_VISITORS = _with_chain("""
SELECT date, count(DISTINCT CASE WHEN sessionid <> '-' THEN sessionid END) AS visitors FROM clean GROUP BY date
""")

UNIQUE_VISITORS_BY_TOPIC = _with_chain("""
SELECT e.label AS topic, count(DISTINCT CASE WHEN f.sessionid <> '-' THEN f.sessionid END) AS visitors
FROM fact f JOIN entries e ON e.dimension = 'topic' AND e.id = f.topic_id GROUP BY e.label
""")

SOURCE_VIEWS_DAILY = _with_chain("""
SELECT date, CASE WHEN referer LIKE '_%baidu%_' THEN 'baidu' WHEN referer LIKE '_%google%_' THEN 'google'
         WHEN referer LIKE '_%weibo%_' THEN 'weibo' WHEN referer LIKE '_%100rmb%_' THEN '100rmb'
         WHEN referer LIKE '_%blog%_' THEN 'blog' WHEN referer LIKE '_%cnodejs%_' THEN 'cnodejs'
         WHEN referer LIKE '_%weixin%_' THEN 'weixin' WHEN referer LIKE '_%duowan%_' THEN 'duowan'
         WHEN referer LIKE '_%cloud%_' THEN 'cloud' ELSE 'other' END AS source_label, count(*) AS views
FROM clean GROUP BY ALL
""")

STATUS_SUMMARY_DAILY = _with_chain("""
SELECT date, status, count(*) AS hits, CAST(sum(TRY_CAST(sent_bytes AS BIGINT)) AS BIGINT) AS bytes
FROM detail GROUP BY date, status
""")

TOP_ERROR_PATHS = _with_chain("""
SELECT path, status, hits, CAST(row_number() OVER (ORDER BY hits DESC, path ASC NULLS LAST, status) AS INTEGER)
    AS position
FROM (SELECT nullif(regexp_split_to_array(request, '\\s+')[2], '') AS path, status, count(*) AS hits
      FROM detail WHERE TRY_CAST(status AS INTEGER) >= 400 GROUP BY ALL)
ORDER BY position LIMIT 20
""")

DROP_STATIC_ASSETS = _with_chain("""
SELECT path, count(*) AS hits,
    coalesce(regexp_full_match(path, '(?:\\S+\\.(?:png|jpg|css|js|ico|gif)|/wp-\\S+|/css/)'), false) AS asset,
    coalesce(regexp_full_match(path, '(?:\\S+.(?:png|jpg|css|js|ico|gif)|/wp-\\S+|/css/)'), false) AS asset_loose
FROM clean GROUP BY path
""")

VIEWS_BY_TOPIC_WITHOUT_ASSETS = _with_chain("""
SELECT e.label AS topic, CAST(count(*) AS BIGINT) AS sum_pv
FROM fact f JOIN entries e ON e.dimension = 'topic' AND e.id = f.topic_id
WHERE NOT coalesce(regexp_full_match(f.path, '(?:\\S+\\.(?:png|jpg|css|js|ico|gif)|/wp-\\S+|/css/)'), false)
GROUP BY e.label
""")

SESSIONIZE_HITS = _with_chain("SELECT file_name, line_no, sessionid, time, visit_no FROM sessionized")

VISIT_METRICS = _with_chain("""
SELECT sessionid, visit_no, start_time, end_time, step_length, duration_ms,
    CAST(duration_ms // 60000 AS VARCHAR) || 'm' || CAST((duration_ms % 60000) // 1000 AS VARCHAR) || 's'
        AS time_length
FROM visits
""")

VISIT_LENGTHS_WITHOUT_LAST_VISIT = _with_chain("""
SELECT sessionid, visit_no, step_length,
    CAST(duration_ms // 60000 AS VARCHAR) || 'm' || CAST((duration_ms % 60000) // 1000 AS VARCHAR) || 's'
        AS time_length
FROM (SELECT *, max(visit_no) OVER (PARTITION BY sessionid) AS k FROM visits)
WHERE k = 1 OR visit_no < k
""")

VISIT_DEPTH_HISTOGRAM = _with_chain("SELECT step_length, count(*) AS visits FROM visits GROUP BY step_length")

DAILY_VISIT_SUMMARY = _with_chain("""
SELECT CAST(start_time AS DATE) AS date, count(*) AS visits, CAST(sum(step_length) AS BIGINT) AS hits,
    avg(step_length) AS avg_steps, avg(duration_ms) AS avg_duration_ms,
    count(*) FILTER (WHERE step_length = 1) AS single_hit_visits
FROM visits GROUP BY 1
""")

BOUNCE_RATE_BY_LANDING_TOPIC = _with_chain("""
SELECT landing_topic, count(*) AS visits, count(*) FILTER (WHERE hits = 1) AS bounces,
    count(*) FILTER (WHERE hits = 1) / count(*) AS bounce_rate
FROM (SELECT CASE WHEN topic_matched THEN topic END AS landing_topic,
          count(*) OVER (PARTITION BY sessionid, visit_no) AS hits,
          row_number() OVER (PARTITION BY sessionid, visit_no ORDER BY time, file_name, line_no) AS pos
      FROM sessionized)
WHERE pos = 1
GROUP BY landing_topic
""")

TOPIC_TRANSITIONS = _with_chain("""
SELECT from_topic, to_topic, count(*) AS transitions FROM (
    SELECT CASE WHEN topic_matched THEN topic END AS from_topic,
        lead(CASE WHEN topic_matched THEN topic END) OVER w AS to_topic,
        lead(1) OVER w AS has_next
    FROM sessionized WINDOW w AS (PARTITION BY sessionid, visit_no ORDER BY time, file_name, line_no))
WHERE has_next IS NOT NULL GROUP BY ALL
""")

LATE_LINES = _with_chain("""
SELECT file_name, line_no, time, file_hour,
    CAST(floor((epoch_ms(file_hour) - epoch_ms(time)) / 60000) AS BIGINT) AS late_minutes
FROM (SELECT file_name, line_no, time,
          strptime(regexp_extract(file_name, 'access-([0-9]{10})\\.log$', 1), '%Y%m%d%H') AS file_hour
      FROM parsed WHERE time IS NOT NULL AND regexp_matches(file_name, 'access-([0-9]{10})\\.log$'))
WHERE time < file_hour
""")

PARSE_YIELD_BY_FILE = _with_chain("""
SELECT l.file_name, count(*) AS lines,
    count(*) FILTER (WHERE l.layout_ok AND p.time IS NOT NULL) AS parsed,
    count(*) FILTER (WHERE NOT l.layout_ok) AS bad_layout,
    count(*) FILTER (WHERE l.layout_ok AND p.time IS NULL) AS bad_time
FROM lines l LEFT JOIN parsed p ON p.file_name = l.file_name AND p.line_no = l.line_no
GROUP BY l.file_name
""")

LOOKUP_COVERAGE = _with_chain("""
SELECT 'district' AS lookup, count(*) AS hits, count(*) FILTER (WHERE district_matched) AS matched,
    count(*) FILTER (WHERE district_matched) / count(*) AS share FROM clean
UNION ALL SELECT 'device', count(*), count(*) FILTER (WHERE device_matched),
    count(*) FILTER (WHERE device_matched) / count(*) FROM clean
UNION ALL SELECT 'topic', count(*), count(*) FILTER (WHERE topic_matched),
    count(*) FILTER (WHERE topic_matched) / count(*) FROM clean
""")

UNKNOWN_AGENTS = _with_chain("""
SELECT user_agent, count(*) AS hits, count(DISTINCT CASE WHEN sessionid <> '-' THEN sessionid END) AS visitors
FROM clean WHERE NOT device_matched GROUP BY user_agent
""")

UNMAPPED_IPS = _with_chain("""
SELECT c.ip, n.ip_num IS NOT NULL AS valid, count(*) AS hits
FROM clean c JOIN ip_numbers n USING (ip) WHERE NOT c.district_matched GROUP BY ALL
""")

UNCLASSIFIED_REQUESTS = _with_chain("SELECT path, count(*) AS hits FROM clean WHERE NOT topic_matched GROUP BY path")

REDELIVERED_LINES = """
SELECT file_name, line_no, count(*) AS copies, min(received_at) AS first_received_at,
    max(received_at) AS last_received_at, count(DISTINCT batch_id) AS batches,
    count(DISTINCT coalesce(line, chr(0) || 'null')) <= 1 AS same_text
FROM access_log GROUP BY file_name, line_no HAVING count(*) > 1
"""

LANDING_BATCH_SUMMARY = """
WITH firsts AS (SELECT file_name, line_no, min(batch_id) AS first_batch FROM access_log GROUP BY ALL),
pairs AS (SELECT DISTINCT a.batch_id, a.file_name, a.line_no, f.first_batch
          FROM access_log a JOIN firsts f USING (file_name, line_no))
SELECT b.batch_id, b.rows, p.new_positions, p.repeated_positions, b.files, b.first_received_at, b.last_received_at
FROM (SELECT batch_id, count(*) AS rows, count(DISTINCT file_name) AS files, min(received_at) AS first_received_at,
          max(received_at) AS last_received_at FROM access_log GROUP BY batch_id) b
JOIN (SELECT batch_id, count(*) FILTER (WHERE batch_id = first_batch) AS new_positions,
          count(*) FILTER (WHERE batch_id > first_batch) AS repeated_positions FROM pairs GROUP BY batch_id) p
USING (batch_id)
"""

DISTINCT_REFERER_IDS = _with_chain("""
SELECT CAST(CASE WHEN referer = '-' THEN 1 WHEN contains(referer, 'baidu') THEN 2
         WHEN contains(referer, 'google') THEN 3 WHEN contains(referer, 'weibo') THEN 4
         WHEN contains(referer, '100rmb') THEN 5 WHEN contains(referer, 'blog') THEN 6
         WHEN contains(referer, 'cnodejs') THEN 7 WHEN contains(referer, 'weixin') THEN 8
         WHEN contains(referer, 'duowan') THEN 9 WHEN contains(referer, 'cloud') THEN 10 ELSE 0 END AS INTEGER)
    AS source_id
FROM (SELECT DISTINCT referer FROM clean)
""")

STREAM_DETAIL_UPSERT = _with_chain("""
SELECT file_name, line_no, ip, sessionid, time, request, status, referer, user_agent, district, source, year, month,
    day FROM detail
""")

STREAM_HOURLY_PAGE_VIEWS = _with_chain("""
SELECT date_trunc('hour', time) AS window_start, count(*) AS views FROM clean GROUP BY 1
""")

STREAM_TOPIC_VIEWS_HOURLY = _with_chain("""
SELECT date_trunc('hour', f.time) AS window_start, e.label AS topic, count(*) AS views
FROM fact f JOIN entries e ON e.dimension = 'topic' AND e.id = f.topic_id GROUP BY 1, 2
""")

LANDING_TO_EXIT_PATHS = _with_chain("""
SELECT landing_topic, exit_topic, count(*) AS visits, CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS rank
FROM (SELECT arg_min_null(CASE WHEN topic_matched THEN topic END, (time, file_name, line_no)) AS landing_topic,
          arg_max_null(CASE WHEN topic_matched THEN topic END, (time, file_name, line_no)) AS exit_topic
      FROM sessionized GROUP BY sessionid, visit_no)
GROUP BY landing_topic, exit_topic
""")

WEEKLY_VISITOR_RETENTION = _with_chain("""
, active AS (SELECT DISTINCT sessionid, CAST(date_trunc('week', date) AS DATE) AS week FROM clean
             WHERE sessionid <> '-'),
firsts AS (SELECT sessionid, min(week) AS cohort_week FROM active GROUP BY sessionid),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM firsts GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_since, count(*) AS visitors, cohort_size,
    count(*) / cohort_size AS retention
FROM active JOIN firsts USING (sessionid) JOIN sizes USING (cohort_week) GROUP BY cohort_week, week, cohort_size
""")

STRICT_INGEST_BY_FILE = _with_chain("""
SELECT file_name, bool_and(layout_ok) AS loaded, count(*) AS lines,
    CASE WHEN bool_and(layout_ok) THEN count(*) ELSE 0 END AS written_lines,
    min(line_no) FILTER (WHERE NOT layout_ok) AS first_bad_line
FROM lines GROUP BY file_name
""")

MONITOR_OUTAGES = _with_chain("""
, probes AS (
    SELECT time, file_name, line_no, CAST(status AS DOUBLE) >= 400 AS failed
    FROM detail JOIN agent_winners USING (user_agent) WHERE device = '开启域名监控'),
numbered AS (
    SELECT *, count(*) FILTER (WHERE NOT failed) OVER (ORDER BY time, file_name, line_no) AS successes,
        min(CASE WHEN NOT failed THEN time END) OVER (ORDER BY time, file_name, line_no
            ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS next_ok
    FROM probes)
SELECT CAST(row_number() OVER (ORDER BY successes) AS INTEGER) AS outage_no, min(time) AS start_time,
    max(time) AS last_failure, min(next_ok) AS recovered_at, count(*) AS failed_probes
FROM numbered WHERE failed GROUP BY successes
""")

DAILY_PAGE_VIEW_CUBE = _with_chain("""
, labelled AS (
    SELECT c.date, f.sessionid, d.label AS device, t.label AS topic, l.label AS location, s.label AS source
    FROM fact f JOIN clean c USING (file_name, line_no)
    LEFT JOIN entries d ON d.dimension = 'device' AND d.id = f.device_id
    LEFT JOIN entries t ON t.dimension = 'topic' AND t.id = f.topic_id
    LEFT JOIN entries l ON l.dimension = 'location' AND l.id = f.location_id
    LEFT JOIN entries s ON s.dimension = 'source' AND s.id = f.source_id)
SELECT date, concat_ws(',', CASE WHEN grouping(device) = 0 THEN 'device' END,
        CASE WHEN grouping(topic) = 0 THEN 'topic' END, CASE WHEN grouping(location) = 0 THEN 'location' END,
        CASE WHEN grouping(source) = 0 THEN 'source' END) AS dims,
    device, topic, location, source, count(*) AS views,
    count(DISTINCT CASE WHEN sessionid <> '-' THEN sessionid END) AS visitors
FROM labelled GROUP BY date, CUBE (device, topic, location, source)
""")

RECOVER_BAD_TIME_LINES = _with_chain("""
    SELECT q.file_name, q.line_no, q.ip, q.sessionid, q.time_raw, q.request, q.status, q.sent_bytes, q.referer, q.user_agent,
        q.new_time AS time, CAST(q.new_time AS DATE) AS date, strftime(q.new_time, '%Y') AS year, strftime(q.new_time, '%m') AS month,
        strftime(q.new_time, '%d') AS day, CAST(hour(q.new_time) AS INTEGER) AS hour, coalesce(d.range_district, q.ip) AS district,
        coalesce((SELECT arg_min(k.word, k.place) FROM (SELECT unnest(['baidu', 'google', 'weibo', '100rmb', 'blog', 'cnodejs', 'weixin',
            'duowan', 'cloud']) AS word, generate_subscripts(['baidu', 'google', 'weibo', '100rmb', 'blog', 'cnodejs', 'weixin', 'duowan',
            'cloud'], 1) AS place) k WHERE q.referer LIKE '_%' || k.word || '%_'), 'other') AS source
    FROM (SELECT *, try_strptime(substr(time_raw, 1, 20), '%d/%b/%Y:%H:%M:%S') AS new_time FROM parsed
          WHERE time IS NULL AND regexp_full_match(time_raw,
            '[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}')) q
    JOIN ip_districts d USING (ip)
    WHERE q.new_time IS NOT NULL""")

VISITS_OF_STORED_FACT = VISIT_METRICS

SAVE_DETAIL_IN_FORMAT = CLEAN_ACCESS_DETAIL

PEAK_CONCURRENT_VISITS = _with_chain("""
, moments AS (
    SELECT DISTINCT start_time AS moment FROM visits
    UNION SELECT unnest(generate_series(CAST(start_time AS DATE) + INTERVAL 1 DAY, end_time, INTERVAL 1 DAY)) FROM visits
),
underway AS (
    SELECT CAST(moment AS DATE) AS date, moment, count(*) AS n
    FROM moments JOIN visits ON start_time <= moment AND moment <= end_time GROUP BY moment
)
SELECT date, max(n) AS peak_visits, arg_min(moment, (-n, moment)) AS peak_time FROM underway GROUP BY date
""")

VISIT_SOURCE_ATTRIBUTION = _with_chain("""
, landings AS (
    SELECT s.sessionid, s.visit_no, arg_min(s.referer, (s.time, s.file_name, s.line_no)) AS referer,
        arg_min(f.source_id, (s.time, s.file_name, s.line_no)) AS source_id
    FROM sessionized s JOIN fact f USING (file_name, line_no) GROUP BY ALL
),
own AS (SELECT *, CASE WHEN referer <> '-' AND NOT starts_with(referer, 'https://www.site.example/') THEN source_id END AS id FROM landings),
credited AS (
    SELECT id, CASE WHEN o.id IS NULL AND sessionid <> '-' THEN
        (SELECT arg_max(e.id, e.visit_no) FROM own e WHERE e.sessionid = o.sessionid AND e.visit_no < o.visit_no AND e.id IS NOT NULL) END AS earlier
    FROM own o
)
SELECT source_id, label AS source, count(*) AS visits, count(earlier) AS returning_visits
FROM (SELECT coalesce(id, earlier, 1) AS source_id, earlier FROM credited)
LEFT JOIN (SELECT id, label FROM entries WHERE dimension = 'source') ON id = source_id GROUP BY source_id, label
""")

BROKEN_INTERNAL_LINKS = _with_chain("""
, requests AS (SELECT d.*, path, TRY_CAST(status AS INTEGER) AS code FROM detail d JOIN request_paths USING (request) WHERE path IS NOT NULL),
latest AS (SELECT path, arg_max(coalesce(code, 0), (time, file_name, line_no)) AS code FROM requests GROUP BY path)
SELECT substr(referer, 25) AS page, path, count(*) AS clicks, max(time) AS last_click
FROM requests WHERE code = 404 AND starts_with(referer, 'https://www.site.example/') AND path IN (SELECT path FROM latest WHERE code = 404)
GROUP BY ALL
""")

PUBLISH_PAGE_VIEW_FACT = _with_chain("SELECT time_id, location_id, source_id, device_id, topic_id, 1 AS pv FROM fact")

PUBLISH_VISIT_LENGTHS = f"SELECT sessionid, visit_no, step_length, time_length FROM ({VISIT_METRICS})"

PUBLISH_DIMENSIONS = _with_chain("""
SELECT dimension, id, label, NULL AS year, NULL AS month, NULL AS day, NULL AS hour FROM entries
UNION ALL SELECT 'time', id, NULL, year, month, day, hour FROM time_dim
""")

VISIT_METRICS_BY_DIMENSION = _with_chain("""
, keys AS (
    SELECT file_name, line_no, unnest([{'dimension': 'device', 'id': device_id}, {'dimension': 'topic', 'id': topic_id},
        {'dimension': 'location', 'id': location_id}, {'dimension': 'source', 'id': source_id}], recursive := true) FROM fact
),
first_keys AS (
    SELECT v.sessionid, v.visit_no, k.dimension, min(k.id) AS id, any_value(v.step_length) AS steps, any_value(v.duration_ms) AS ms
    FROM visits v JOIN sessionized s ON s.sessionid = v.sessionid AND s.visit_no = v.visit_no AND s.time = v.start_time
    JOIN keys k USING (file_name, line_no) GROUP BY ALL
)
SELECT dimension, label, count(*) AS visits, avg(steps) AS avg_steps, avg(ms) AS avg_duration_ms
FROM first_keys JOIN entries USING (dimension, id) GROUP BY dimension, label
""")
