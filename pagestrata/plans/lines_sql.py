"""DuckDB queries for the jobs that process exported JSON lines."""

from pagestrata.plans.shared_sql import (
    LINES,
    FEATURE_COLUMNS_SQL,
    render_per_feature,
    json_string,
)

_IS_BLANK = "coalesce(trim(line_text, ' '), '') = ''"
_ISO_TIME = r"^\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?$"
_JSON_TYPE = "coalesce(json_type(doc, '$.{f}'), 'NULL')"


def _count_values(condition: str) -> str:
    return f"coalesce(sum({render_per_feature(f'({condition})::INT', ' + ')}) FILTER (long), 0)::BIGINT"


LOAD_FEATURE_LINES = f"""
WITH {LINES}
SELECT line_id, doc IS NOT NULL AS valid, if(doc IS NULL, line_text, NULL) AS bad_line,
       title, url, url_hash,
       try_cast(regexp_extract(doc ->> '$.scraped_at', '{_ISO_TIME}') AS TIMESTAMP) AS scraped_at,
       {json_string("doc", "first_paragraph")} AS first_paragraph,
       CASE (doc -> '$.has_infobox')::VARCHAR WHEN 'true' THEN true WHEN 'false' THEN false END
           AS has_infobox,
       {FEATURE_COLUMNS_SQL}
FROM lines WHERE NOT {_IS_BLANK}
"""

INFER_FEATURE_SCHEMA = f"""
WITH {LINES},
fields AS (SELECT doc, unnest(json_keys(doc)) AS field FROM parsed),
kinds AS (
    SELECT field, count(*) AS lines,
           CASE json_type(doc, '/' || field)
               WHEN 'VARCHAR' THEN 'string'
               WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
               ELSE lower(json_type(doc, '/' || field)) END AS json_kind
    FROM fields GROUP BY ALL
),
types AS (
    SELECT field, ((SELECT count(doc) FROM parsed) - sum(lines))::BIGINT AS lines_without,
           string_agg(json_kind, ' ' ORDER BY json_kind) FILTER (json_kind <> 'null') AS seen
    FROM kinds GROUP BY field
)
SELECT field, json_kind, lines, lines_without,
       CASE WHEN NOT contains(seen, ' ') THEN seen WHEN seen = 'double integer' THEN 'double'
            ELSE 'string' END AS inferred_type
FROM kinds JOIN types USING (field)
"""

CLEAN_FEATURE_LINES = f"""
WITH {LINES}
SELECT line_id, url, title, {render_per_feature("coalesce({f}, 0) AS {f}")}
FROM lines WHERE lines.page_length_chars > 100
"""

CLEANING_REPORT = f"""
WITH {LINES}
SELECT file_name, count(*) AS lines, count(*) FILTER ({_IS_BLANK}) AS blank,
       count(*) FILTER (doc IS NULL AND NOT {_IS_BLANK}) AS broken,
       count(doc) FILTER (NOT long) AS too_short, count(*) FILTER (long) AS kept,
       {_count_values("{f} IS NOT NULL AND " + _JSON_TYPE + " = 'VARCHAR'")} AS values_from_text,
       {_count_values(_JSON_TYPE + " = 'NULL'")} AS values_missing,
       {_count_values("{f} IS NULL AND " + _JSON_TYPE + " <> 'NULL'")} AS values_unusable
FROM (SELECT *, coalesce(page_length_chars > 100, false) AS long FROM lines)
GROUP BY file_name
"""
