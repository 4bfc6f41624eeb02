"""DuckDB queries for the feature store jobs."""

from pagestrata.plans.shared_sql import (
    LATEST_DOCUMENTS,
    LINES,
    FEATURE_COLUMNS_SQL,
    DOCUMENT_COLUMNS_SQL,
    render_per_feature,
)

EXPORT_FEATURE_STORE = f"""
SELECT * REPLACE (
    replace(strftime(scraped_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS scraped_at
)
FROM (SELECT {DOCUMENT_COLUMNS_SQL} FROM feature_store)
"""

UPSERT_FEATURE_DOCUMENTS = f"""
WITH {LATEST_DOCUMENTS}
SELECT {DOCUMENT_COLUMNS_SQL}, store_id, if(store_id IS NULL, 'inserted', 'updated') AS action
FROM last_documents LEFT JOIN (SELECT url_hash, store_id FROM feature_store) USING (url_hash)
UNION ALL
SELECT {DOCUMENT_COLUMNS_SQL}, store_id, 'kept' FROM feature_store ANTI JOIN last_documents USING (url_hash)
"""

_LAST_PATCHED_VALUE = """
    last({f} ORDER BY line_id NULLS FIRST)
    FILTER (doc IS NULL OR json_exists(doc, '$.{f}')) AS {f}"""

UPSERT_PARTIAL_LINES = f"""
WITH {LINES},
writes AS (
    SELECT * FROM lines WHERE url_hash IS NOT NULL UNION ALL BY NAME SELECT * FROM feature_store
)
SELECT url_hash, max(store_id) AS store_id, {_LAST_PATCHED_VALUE.format(f="title")},
       {render_per_feature(_LAST_PATCHED_VALUE)}, count(line_id) AS lines_applied
FROM writes GROUP BY url_hash
"""

_OUTCOMES_CTE = """
outcomes AS (
    SELECT doc_seq, batch_id, url_hash,
           CASE WHEN url_hash IS NULL THEN 'no_key' WHEN store_id IS NOT NULL THEN 'already_stored'
                WHEN row_number() OVER in_order = 1 THEN 'saved' ELSE 'duplicate' END AS outcome,
           CASE WHEN store_id IS NOT NULL THEN s.page_length_chars
                WHEN url_hash IS NOT NULL THEN first_value(d.page_length_chars) OVER in_order
           END AS stored_length
    FROM scraped_features d LEFT JOIN feature_store s USING (url_hash)
    WINDOW in_order AS (PARTITION BY url_hash ORDER BY doc_seq)
)"""

INSERT_ABSENT_DOCUMENTS = (
    f"WITH {_OUTCOMES_CTE} SELECT * EXCLUDE (batch_id) FROM outcomes"
)

UPSERT_BATCH_COUNTERS = f"""
WITH {_OUTCOMES_CTE},
growing AS (
    SELECT *, count(*) FILTER (outcome = 'saved') OVER (ORDER BY doc_seq) AS growth FROM outcomes
)
SELECT batch_id, count(*) AS documents, count(*) FILTER (outcome = 'saved') AS saved,
       count(*) FILTER (outcome IN ('already_stored', 'duplicate')) AS updated,
       count(*) FILTER (outcome = 'no_key') AS errors,
       arg_max(growth, doc_seq) + (SELECT count(*) FROM feature_store) AS store_rows
FROM growing GROUP BY batch_id
"""

_URL_COUNTS = """
    count(*) AS row_count, count(*) - count(nullif(url, '')) AS without_url,
    count(DISTINCT nullif(url, '')) AS distinct_urls,
    row_count - without_url - distinct_urls AS repeats,
    (SELECT count(*) FROM shared) AS urls_in_both"""

STORE_COUNTS = f"""
WITH shared AS (SELECT url FROM link_store WHERE url <> '' INTERSECT SELECT url FROM feature_store)
SELECT 'raw_articles' AS store, {_URL_COUNTS} FROM link_store
UNION ALL
SELECT 'clean_features', {_URL_COUNTS} FROM feature_store
"""

UNIQUE_KEY_VIOLATIONS = f"""
SELECT url_hash, count(*) AS copies, count(DISTINCT [{FEATURE_COLUMNS_SQL}]) AS versions,
       bool_or(from_store) AS in_store,
       min(scraped_at) AS first_scraped_at, max(scraped_at) AS last_scraped_at
FROM (
    SELECT {DOCUMENT_COLUMNS_SQL}, true AS from_store FROM feature_store
    UNION ALL SELECT {DOCUMENT_COLUMNS_SQL}, false FROM scraped_features
)
GROUP BY url_hash HAVING copies > 1
"""

AUDIT_URL_HASHES = """
SELECT url_hash, url, md5(url) AS expected_hash,
       CASE WHEN url IS NULL THEN 'no_url' WHEN lower(url_hash) = md5(url) THEN 'letter_case'
            ELSE 'other' END AS problem,
       coalesce(md5(url) IN (SELECT url_hash FROM feature_store), false) AS expected_taken
FROM feature_store WHERE url_hash IS DISTINCT FROM md5(url)
"""
