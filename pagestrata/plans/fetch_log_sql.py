"""DuckDB queries for the fetch log jobs."""

from pagestrata.plans.shared_sql import ATTEMPTS, ERROR_RATES

SCRAPE_RUN_STATISTICS = f"""
WITH {ATTEMPTS}
SELECT run_id, count(r.started_at) > 0 AS registered, count(attempt_id) AS total,
       count(*) FILTER (NOT failed) AS success, count(*) FILTER (failed) AS failures,
       count(*) FILTER (timed_out) AS timeouts, count(*) FILTER (is_empty) AS empty_fields,
       100 * success / greatest(1, total) AS success_rate,
       100 * failures / greatest(1, total) AS failure_rate,
       avg(spent) AS avg_time_per_page, 60 * total / nullif(sum(spent), 0) AS pages_per_minute
FROM attempts FULL JOIN scrape_runs r USING (run_id)
GROUP BY run_id
"""

PAIRED_WAIT_OUTCOMES = f"""
WITH {ATTEMPTS},
lasts AS (
    SELECT url, strict_waits, if(is_empty, 'empty', status) AS outcome, elapsed_s
    FROM attempts a JOIN scrape_runs USING (run_id)
    WHERE experiment = 'waits'
    QUALIFY row_number() OVER (
        PARTITION BY url, strict_waits ORDER BY a.started_at DESC, attempt_id DESC
    ) = 1
)
SELECT b.outcome AS basic_outcome, s.outcome AS strict_outcome, count(*) AS urls,
       avg(b.elapsed_s) AS mean_basic_s, avg(s.elapsed_s) AS mean_strict_s
FROM lasts b JOIN lasts s USING (url)
WHERE NOT b.strict_waits AND s.strict_waits
GROUP BY ALL
"""

RATES_BY_SITE_AND_DELAY = f"""
WITH {ATTEMPTS}
SELECT site, delay_min, delay_max, count(*) AS attempts, count(DISTINCT url) AS urls,
       {ERROR_RATES}, 60 * count(*) / nullif(sum(spent), 0) AS pages_per_minute
FROM attempts LEFT JOIN scrape_runs USING (run_id)
GROUP BY site, delay_min, delay_max
"""

RETRY_CANDIDATES = f"""
WITH {ATTEMPTS},
aged AS (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY started_at DESC, attempt_id DESC) AS age
    FROM attempts
),
histories AS (
    SELECT url, count(*) AS attempts,
           coalesce(min(age) FILTER (NOT failed) - 1, count(*)) AS failures_in_a_row,
           max(started_at) FILTER (NOT failed) AS last_ok_at
    FROM aged GROUP BY url
)
SELECT url, status AS last_status, error_text AS last_error, started_at AS last_tried_at,
       attempts, failures_in_a_row, last_ok_at
FROM aged JOIN histories USING (url)
WHERE age = 1 AND failed
"""
