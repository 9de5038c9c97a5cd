"""Each job with a SQL statement returns the same rows as DuckDB running it."""

import duckdb
import pytest

from fleetwatch import job_sql, jobs
from fleetwatch.sources.tables import table_path
from tests.frames import assert_same

CHECKED = ["active_hosts", "host_cap", "fleet_size", "daily_scan", "lookback_filter", "host_set_filter",
           "series_cap", "fleet_daily_volume", "host_purpose_changes", "metric_ingest",
           "score_history_dedupe", "score_series", "anomaly_points", "anomaly_counts", "daily_anomaly_summary",
           "alert_filter", "top_anomalous_hosts", "latest_host_scores", "fleet_incidents", "alert_threshold_sweep",
           "alert_daily_summary", "alert_repeats", "alert_store_drift", "open_alert_digest",
           "shared_host_names", "hourly_rollup"]


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("metric_docs", "score_history", "alert_store_1", "alert_store_2"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(data_dir, t)}')")
    return con.execute(sql).df()


@pytest.mark.parametrize("name", CHECKED)
def test_job_matches_sql(spark, sf001, name):
    got = getattr(jobs, name)(spark, sf001).toPandas()
    want = duck(sf001, getattr(job_sql, f"{name.upper()}_SQL"))
    want.columns = list(got.columns)
    assert_same(got, want)
