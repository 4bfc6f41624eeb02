"""DuckDB query for the coverage report; the other collection jobs require HTML parsing."""

from pagestrata.plans.shared_sql import SITE

COLLECTION_COVERAGE = f"""
SELECT {SITE} AS site, count(*) AS harvested,
       count(*) FILTER (url IN (SELECT url FROM fetch_attempts)) AS attempted,
       count(*) FILTER (url IN (SELECT url FROM fetch_attempts WHERE status = 'ok')) AS fetched,
       count(*) FILTER (md5(url) IN (SELECT url_hash FROM feature_store)) AS "stored",
       count(*) FILTER (
           md5(url) IN (SELECT url_hash FROM feature_store WHERE page_length_chars > 100)
       ) AS clusterable,
       100 * avg((md5(url) IN (SELECT url_hash FROM feature_store))::INT) AS stored_pct
FROM (SELECT DISTINCT url FROM link_store WHERE url <> '')
GROUP BY site
"""
