"""DuckDB reference queries for the streaming counters after the full fetch log has arrived."""

from pagestrata.plans.shared_sql import ATTEMPTS, ERROR_RATES

STREAM_RUN_COUNTERS = f"""
WITH {ATTEMPTS}
SELECT run_id, experiment, count(*) AS total, count(*) FILTER (NOT failed) AS success,
       count(*) FILTER (failed) AS failures, count(*) FILTER (timed_out) AS timeouts,
       count(*) FILTER (is_empty) AS empty_fields, sum(spent) AS total_time,
       max(a.started_at) AS last_started_at
FROM attempts a LEFT JOIN scrape_runs USING (run_id) GROUP BY run_id, experiment
"""

STREAM_HOURLY_RATES = f"""
WITH {ATTEMPTS}
SELECT site, date_trunc('hour', started_at) AS hour_start, count(*) AS attempts, {ERROR_RATES}
FROM attempts GROUP BY site, hour_start
"""
