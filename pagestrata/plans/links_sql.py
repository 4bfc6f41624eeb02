"""DuckDB queries for the jobs that process link files and the link store."""

from pagestrata.plans.shared_sql import FILE_LINKS

READ_LINK_FILES = (
    f"WITH {FILE_LINKS} SELECT file_id, link_pos, title, url FROM file_links"
)

FIRST_LINKS_SAMPLE = f"""
WITH {FILE_LINKS},
numbered AS (
    SELECT *, (row_number() OVER (ORDER BY written_at, file_id, link_pos))::INT AS sample_no
    FROM file_links
)
SELECT experiment, sample_no, file_id, title, url
FROM (VALUES ('waits', 50), ('browser', 30), ('rate', 40)) AS samples (experiment, size)
JOIN numbered ON sample_no <= size
"""

EXPORT_LINK_LISTS = """
SELECT load_id, count(*)::INT AS link_count,
       list({'title': title, 'url': url} ORDER BY link_id) AS links
FROM link_store GROUP BY load_id
"""

APPEND_LINK_FILES = f"""
WITH {FILE_LINKS}
SELECT 'store' AS origin, link_id AS source_id, 0 AS link_pos, saved_at, title, url FROM link_store
UNION ALL
SELECT 'file', file_id, link_pos, written_at, title, url FROM file_links
"""

FIRST_SEEN_LINKS = """
WITH seen AS (
    SELECT min(link_id) AS link_id, count(*) AS times_seen, count(DISTINCT load_id) AS loads
    FROM link_store WHERE url <> '' GROUP BY url
)
SELECT url, link_id, title, saved_at, times_seen, loads FROM seen JOIN link_store USING (link_id)
"""

LINK_PAGE_LOOKUP = """
WITH snapshots AS (
    SELECT url, page_id, fetched_at, length(html)::INT AS html_chars,
           count(*) OVER (PARTITION BY url) AS versions
    FROM (SELECT DISTINCT * FROM article_pages)
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1
)
SELECT link_id, url,
       CASE WHEN coalesce(url, '') = '' THEN 'no_url' WHEN page_id IS NULL THEN 'not_saved'
            WHEN coalesce(html_chars, 0) = 0 THEN 'no_html' ELSE 'found' END AS status,
       coalesce(versions, 0) AS snapshots, page_id, fetched_at, html_chars
FROM link_store LEFT JOIN snapshots USING (url)
"""
