"""DuckDB queries for the three scraper experiments."""

from pagestrata.plans.shared_sql import ATTEMPTS, ERROR_RATES

_MEASURES = f"""
    count(attempt_id) AS attempts, {ERROR_RATES}, avg(spent) AS avg_time_per_page,
    coalesce(sum(spent), 0) AS total_time,
    60 * count(attempt_id) / nullif(sum(spent), 0) AS pages_per_minute"""

_ATTEMPTS_WITH_RUNS = (
    f"{ATTEMPTS}, tried AS (SELECT * FROM attempts JOIN scrape_runs USING (run_id))"
)

COMPARE_WAIT_STRATEGIES = f"""
WITH {_ATTEMPTS_WITH_RUNS},
variants AS (
    SELECT variant, {_MEASURES}
    FROM (VALUES ('basic', false), ('strict', true)) AS settings (variant, setting)
    LEFT JOIN tried ON experiment = 'waits' AND strict_waits = setting
    GROUP BY variant
)
SELECT v.variant, v.attempts, v.failure_rate, v.empty_fields_rate, v.timeout_rate,
       v.avg_time_per_page, b.failure_rate - s.failure_rate AS failure_drop,
       s.failure_rate < b.failure_rate AS strict_helps,
       CASE WHEN s.avg_time_per_page > b.avg_time_per_page AND b.avg_time_per_page > 0
            THEN 100 * (s.avg_time_per_page / b.avg_time_per_page - 1) END AS overhead_pct
FROM variants v, variants b, variants s
WHERE b.variant = 'basic' AND s.variant = 'strict'
"""

COMPARE_BROWSER_MODES = f"""
WITH {_ATTEMPTS_WITH_RUNS},
variants AS (
    SELECT variant, {_MEASURES}
    FROM (VALUES ('headless', true), ('non_headless', false)) AS settings (variant, setting)
    LEFT JOIN tried ON experiment = 'browser' AND headless = setting
    GROUP BY variant
),
gain AS (
    SELECT 100 * (1 - h.avg_time_per_page / nullif(w.avg_time_per_page, 0)) AS speedup
    FROM variants h, variants w WHERE h.variant = 'headless' AND w.variant = 'non_headless'
)
SELECT variant, attempts, failure_rate, timeout_rate, avg_time_per_page,
       abs(speedup) AS difference_pct,
       CASE speedup > 0 WHEN true THEN 'faster' WHEN false THEN 'slower' END AS verdict
FROM variants, gain
"""

COMPARE_RATE_POLICIES = f"""
WITH {_ATTEMPTS_WITH_RUNS},
policies AS (
    SELECT policy, {_MEASURES}
    FROM (VALUES ('fast', 0.1, 0.3), ('polite', 1.0, 2.0)) AS settings (policy, low, high)
    LEFT JOIN tried ON experiment = 'rate' AND delay_min = low AND delay_max = high
    GROUP BY policy
)
SELECT v.policy, v.attempts, v.total_time, v.pages_per_minute, v.failure_rate, v.timeout_rate,
       v.empty_fields_rate, f.pages_per_minute / p.pages_per_minute AS speed_ratio,
       f.failure_rate - p.failure_rate AS extra_failures
FROM policies v, policies f, policies p
WHERE f.policy = 'fast' AND p.policy = 'polite'
"""
