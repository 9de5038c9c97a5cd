"""SQL statements of what some jobs in :mod:`fleetwatch.jobs` return, with
the same default parameters, written for DuckDB over the landing tables
registered as views under their names.  Tests compare each job with its
statement.  Model results (forests, scores of fitted models) have no
statement here; they are tested by their laws and by a direct re-computation.
"""

from fleetwatch.functions import catalog

# Documents once each: the earliest ingested copy per sample_id, host known.
_DOCS = """(SELECT * FROM metric_docs WHERE beat.hostname IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY ingested_at) = 1)"""

# Stored score rows once per (host, minute): greatest index_name, then doc_id.
_DEDUPED = """(SELECT * EXCLUDE (rn) FROM (
  SELECT *, count(*) OVER (PARTITION BY hostname, event_time) AS n_copies,
         row_number() OVER (PARTITION BY hostname, event_time ORDER BY index_name DESC, doc_id DESC) AS rn
  FROM score_history) WHERE rn = 1)"""

_SETS = ["cpu", "memory", "load", "socket_summary", "process_summary", "ALL"]

# Long score series: six rows per stored row.
_SERIES = "(" + "\nUNION ALL\n".join(
    f"SELECT hostname, event_time AS minute, '{s}' AS feature_set, {s}_score AS score, "
    f"CAST({s}_label AS INTEGER) AS label FROM {_DEDUPED}" for s in _SETS) + ")"

_ALERTS = """(SELECT 'alert_store_1' AS store, * FROM alert_store_1
  UNION ALL SELECT 'alert_store_2' AS store, * FROM alert_store_2)"""

ACTIVE_HOSTS_SQL = f"""
SELECT beat.hostname AS hostname, count(*) AS n_docs FROM {_DOCS}
WHERE metricset.name = 'uptime' AND event_date = DATE '2026-11-30' AND service.aim_of_use = 'PROD'
GROUP BY 1"""

HOST_CAP_SQL = f"""
SELECT hostname, n_docs, CAST(row_number() OVER (ORDER BY n_docs DESC, hostname) AS INTEGER) AS rank
FROM ({ACTIVE_HOSTS_SQL})"""

FLEET_SIZE_SQL = f"""
SELECT event_date,
  count(DISTINCT CASE WHEN metricset.name = 'uptime' AND service.aim_of_use = 'PROD' THEN beat.hostname END) AS n_hosts,
  count(DISTINCT beat.hostname) AS n_reporting
FROM {_DOCS} GROUP BY 1"""

DAILY_SCAN_SQL = f"""
SELECT sample_id, beat.hostname AS hostname, metricset.name AS metricset, event_time AS ts,
       service.aim_of_use AS aim_of_use
FROM {_DOCS} WHERE event_date = DATE '2026-11-30'"""

LOOKBACK_FILTER_SQL = f"""
SELECT sample_id, beat.hostname AS hostname, metricset.name AS metricset, event_time AS ts
FROM {_DOCS} WHERE event_time >= TIMESTAMPTZ '2026-10-31 00:00:00+00'"""

HOST_SET_FILTER_SQL = f"""
SELECT sample_id, beat.hostname AS hostname, metricset.name AS metricset, event_time AS ts
FROM {_DOCS} WHERE metricset.name IN ('cpu', 'load')
  AND beat.hostname IN (SELECT hostname FROM ({ACTIVE_HOSTS_SQL}))"""

SERIES_CAP_SQL = f"""
SELECT * FROM (
  SELECT beat.hostname AS hostname, metricset.name AS feature_set, sample_id, event_time AS ts,
         row_number() OVER (PARTITION BY beat.hostname, metricset.name ORDER BY event_time, sample_id) AS rank
  FROM {_DOCS}
  WHERE metricset.name IN ('cpu', 'memory', 'load', 'socket_summary', 'process_summary')
    AND event_time >= TIMESTAMPTZ '2026-10-31 00:00:00+00')
WHERE rank <= 50000"""

FLEET_DAILY_VOLUME_SQL = """
SELECT event_date, metricset.name AS metricset, count(*) AS n_rows, count(DISTINCT sample_id) AS n_docs,
       count(DISTINCT beat.hostname) AS n_hosts, count(*) FILTER (WHERE beat.hostname IS NULL) AS n_null_host
FROM metric_docs GROUP BY 1, 2"""

HOST_PURPOSE_CHANGES_SQL = f"""
SELECT hostname, event_date, purposes, list_contains(purposes, 'PROD') AS is_prod,
       coalesce(lag(purposes) OVER (PARTITION BY hostname ORDER BY event_date) != purposes, false) AS changed
FROM (SELECT beat.hostname AS hostname, event_date,
             list_sort(list(DISTINCT coalesce(service.aim_of_use, 'null'))) AS purposes
      FROM {_DOCS} WHERE metricset.name = 'uptime' GROUP BY 1, 2)"""

METRIC_INGEST_SQL = """
SELECT sample_id, beat.hostname AS hostname, metricset.name AS metricset, event_time AS ts, ingested_at, event_date,
  CASE WHEN beat.hostname IS NULL OR regexp_matches(beat.hostname, '^[ \\t\\n\\x0B\\f\\r\\x{00A0}]*$') THEN 'no_host'
       WHEN epoch_us(event_time) - epoch_us(ingested_at) > 60000000 THEN 'future' ELSE 'ok' END AS verdict
FROM metric_docs QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY ingested_at) = 1"""

SCORE_HISTORY_DEDUPE_SQL = "SELECT doc_id, index_name, hostname, event_time, " + ", ".join(
    f"{s}_score, CAST({s}_label AS INTEGER) AS {s}_label" for s in _SETS) + f", n_copies FROM {_DEDUPED}"

SCORE_SERIES_SQL = f"SELECT * FROM {_SERIES}"

ANOMALY_POINTS_SQL = f"""
SELECT hostname, minute, feature_set, CAST(-1 AS INTEGER) AS value, score FROM {_SERIES} WHERE label = -1"""

ANOMALY_COUNTS_SQL = f"""
SELECT hostname, feature_set, n_anomalies,
  CASE feature_set WHEN 'socket_summary' THEN 'socket' WHEN 'process_summary' THEN 'process' ELSE feature_set END
    || ' - ' || CAST(n_anomalies AS VARCHAR) AS caption
FROM (SELECT hostname, feature_set, count(*) FILTER (WHERE label = -1) AS n_anomalies FROM {_SERIES} GROUP BY 1, 2)"""

DAILY_ANOMALY_SUMMARY_SQL = f"""
SELECT CAST(timezone('UTC', minute) AS DATE) AS day, feature_set, count(DISTINCT hostname) AS n_hosts,
       count(*) AS n_minutes, count(*) FILTER (WHERE label = -1) AS n_anomalies,
       count(*) FILTER (WHERE score < -0.1) AS n_alert_level, min(score) AS min_score
FROM {_SERIES} GROUP BY 1, 2"""

ALERT_FILTER_SQL = f"""
SELECT hostname, minute, feature_set AS feature, score, CAST(-1 AS INTEGER) AS status
FROM {_SERIES} WHERE score < -0.1"""

TOP_ANOMALOUS_HOSTS_SQL = f"""
SELECT feature_set, CAST(rank AS INTEGER) AS rank, hostname, n_anomalies FROM (
  SELECT feature_set, hostname, n_anomalies,
         row_number() OVER (PARTITION BY feature_set ORDER BY n_anomalies DESC, hostname) AS rank
  FROM (SELECT feature_set, hostname, count(*) AS n_anomalies FROM {_SERIES}
        WHERE label = -1 AND minute >= TIMESTAMPTZ '2026-11-23 23:59:59+00'
          AND minute < TIMESTAMPTZ '2026-11-30 23:59:59+00' GROUP BY 1, 2))
WHERE rank <= 10"""

LATEST_HOST_SCORES_SQL = "SELECT hostname, event_time, " + ", ".join(
    f"{s}_score, CAST({s}_label AS INTEGER) AS {s}_label" for s in _SETS) + f""",
  CAST(trunc((epoch_us(TIMESTAMPTZ '2026-11-30 23:59:59+00') - epoch_us(event_time)) / 60000000.0) AS BIGINT)
    AS age_minutes
FROM {_DEDUPED} QUALIFY row_number() OVER (PARTITION BY hostname ORDER BY event_time DESC) = 1"""

FLEET_INCIDENTS_SQL = f"""
SELECT minute, feature_set, count(DISTINCT hostname) AS n_hosts, list_sort(list(DISTINCT hostname)) AS hosts,
       min(score) AS min_score
FROM {_SERIES} WHERE label = -1 GROUP BY 1, 2 HAVING count(DISTINCT hostname) >= 3"""

ALERT_THRESHOLD_SWEEP_SQL = f"""
SELECT s.feature_set, t.threshold, count(*) FILTER (WHERE s.score < t.threshold) AS n_alerts,
       count(DISTINCT s.hostname) FILTER (WHERE s.score < t.threshold) AS n_hosts,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE s.score < t.threshold) / count(*) ELSE 0.0 END AS share
FROM {_SERIES} s CROSS JOIN (SELECT CAST(unnest([-0.2, -0.15, -0.1, -0.05, 0.0]) AS DOUBLE) AS threshold) t
GROUP BY 1, 2"""

ALERT_DAILY_SUMMARY_SQL = f"""
SELECT store, CAST(timezone('UTC', "DATETIME") AS DATE) AS day, hostname, feature, count(*) AS n_alerts,
       min(score) AS min_score
FROM {_ALERTS} GROUP BY 1, 2, 3, 4"""

ALERT_REPEATS_SQL = f"""
SELECT store, hostname, feature, score, count(*) AS n_rows, min("DATETIME") AS first_at, max("DATETIME") AS last_at,
       list(id ORDER BY id) AS ids
FROM {_ALERTS} GROUP BY 1, 2, 3, 4 HAVING count(*) >= 2"""

ALERT_STORE_DRIFT_SQL = f"""
WITH n AS (SELECT *, row_number() OVER (PARTITION BY store, hostname, feature, score
                                        ORDER BY "DATETIME" NULLS FIRST, id) AS i FROM {_ALERTS})
SELECT a.store, a.id, a.hostname, a.feature, a.score, a."DATETIME" FROM n a
WHERE NOT EXISTS (SELECT 1 FROM n b WHERE b.store <> a.store AND b.hostname = a.hostname
                  AND b.feature = a.feature AND b.score = a.score AND b.i = a.i)"""

OPEN_ALERT_DIGEST_SQL = """
SELECT hostname, feature, n_alerts, min_score, last_at,
       CAST(row_number() OVER (ORDER BY min_score, hostname, feature) AS INTEGER) AS rank
FROM (SELECT hostname, feature, count(*) AS n_alerts, min(score) AS min_score, max("DATETIME") AS last_at
      FROM alert_store_1 WHERE status = -1 AND "DATETIME" >= TIMESTAMPTZ '2026-11-29 23:59:59+00'
        AND "DATETIME" < TIMESTAMPTZ '2026-11-30 23:59:59+00' GROUP BY 1, 2)"""

SHARED_HOST_NAMES_SQL = f"""
WITH boots AS (
  SELECT beat.hostname AS hostname, event_time AS ts, epoch_us(event_time) - 1000 * system.uptime.duration.ms AS boot
  FROM {_DOCS} WHERE metricset.name = 'uptime' AND system.uptime.duration.ms IS NOT NULL
    AND epoch_us(event_time) - epoch_us(ingested_at) <= 60000000),
judged AS (
  SELECT *, coalesce(max(boot) OVER (PARTITION BY hostname ORDER BY epoch_us(ts)
    RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - boot > 60000000, false) AS conflict
  FROM boots)
SELECT hostname, count(*) AS n_docs, count(*) FILTER (conflict) AS n_conflicts,
       min(ts) FILTER (conflict) AS first_conflict, count(*) FILTER (conflict) > 0 AS is_shared
FROM judged GROUP BY 1"""

_VALUES = "\nUNION ALL\n".join(
    f"SELECT beat.hostname AS hostname, '{s}' AS feature_set, '{path}' AS feature, "
    f"date_trunc('hour', event_time) AS hour, CAST({path} AS DOUBLE) AS x FROM docs WHERE metricset.name = '{s}'"
    for s, paths in catalog.SET_FEATURES.items() for path in paths)

HOURLY_ROLLUP_SQL = f"""
WITH docs AS {_DOCS}, v AS ({_VALUES})
SELECT hostname, feature_set, feature, hour, count(*) AS n, min(x) AS min_value, avg(x) AS avg_value, max(x) AS max_value
FROM v WHERE isfinite(x) GROUP BY ALL"""
