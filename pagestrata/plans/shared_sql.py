"""DuckDB SQL fragments shared by the ``_sql`` modules."""

from pagestrata.schemas import DOCUMENT_COLUMNS, FEATURES


def render_per_feature(template: str, separator: str = ", ") -> str:
    """Render a SQL template per feature, substituting its name for ``{f}``; join the results."""
    return separator.join(template.replace("{f}", feature) for feature in FEATURES)


def json_string(json_expr: str, field: str) -> str:
    """Build SQL that extracts a JSON string field, or NULL for any other type."""
    return f"if(json_type({json_expr}, '$.{field}') = 'VARCHAR', ({json_expr} ->> '$.{field}'), NULL)"


def json_number(json_expr: str, field: str) -> str:
    """Build SQL that parses a JSON number or numeric string field as a finite double, else NULL."""
    text_expr = f"trim({json_expr} ->> '$.{field}', ' ')"
    number_expr = f"try_cast({text_expr} AS DOUBLE)"
    decimal_pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return f"if(regexp_full_match({text_expr}, '{decimal_pattern}') AND isfinite({number_expr}), {number_expr}, NULL)"


FEATURE_COLUMNS_SQL = render_per_feature("{f}")
DOCUMENT_COLUMNS_SQL = ", ".join(DOCUMENT_COLUMNS)
FEATURE_NAMES = f"(SELECT unnest({list(FEATURES)}) AS feature)"
SITE = "if(contains(url, '://'), regexp_extract(url, '://([^/]*)', 1), NULL)"

LABEL = """
    CASE WHEN page_length_chars > 10000 AND num_references > 30 THEN 'extensive'
         WHEN page_length_chars < 3000 AND num_references < 10 THEN 'short'
         WHEN num_infobox_rows > 10 THEN 'infobox'
         WHEN num_references > 20 THEN 'documented'
         ELSE 'general' END"""

ATTEMPTS = f"""
attempts AS (
    SELECT DISTINCT *, {SITE} AS site, coalesce(elapsed_s, 0) AS spent, status <> 'ok' AS failed,
           status = 'timeout' AS timed_out, status = 'ok' AND paragraph_missing IS TRUE AS is_empty
    FROM fetch_attempts
)"""

ERROR_RATES = """
    coalesce(100 * avg(failed::INT), 0) AS failure_rate,
    coalesce(100 * avg(timed_out::INT), 0) AS timeout_rate,
    coalesce(100 * avg(is_empty::INT), 0) AS empty_fields_rate"""

LINES = f"""
parsed AS (
    SELECT *, if(json_type(try_cast(line_text AS JSON)) = 'OBJECT', line_text, NULL) AS doc
    FROM feature_lines
),
lines AS (
    SELECT *, {json_string("doc", "url")} AS url, {json_string("doc", "title")} AS title,
           {json_string("doc", "url_hash")} AS url_hash,
           {render_per_feature(json_number("doc", "{f}") + " AS {f}")}
    FROM parsed
)"""

FILE_LINKS = f"""
arrays AS MATERIALIZED (
    SELECT * FROM link_files WHERE json_type(try_cast(json_text AS JSON)) = 'ARRAY'
),
elements AS (
    SELECT file_id, written_at, unnest(items) AS item, generate_subscripts(items, 1) AS link_pos
    FROM (SELECT *, json_extract(json_text, '$[*]') AS items FROM arrays)
),
file_links AS (
    SELECT file_id, written_at, link_pos::INT AS link_pos,
           {json_string("item", "title")} AS title, {json_string("item", "url")} AS url
    FROM elements
)"""

LATEST_DOCUMENTS = """
last_documents AS (
    SELECT * FROM scraped_features WHERE url_hash IS NOT NULL
    QUALIFY doc_seq = max(doc_seq) OVER (PARTITION BY url_hash)
)"""

FILL_NULL_FEATURES = (
    f"REPLACE ({render_per_feature('coalesce({f}, 0)::DOUBLE AS {f}')})"
)

ARTICLES = f"""
articles AS (SELECT * {FILL_NULL_FEATURES} FROM feature_store WHERE page_length_chars > 100),
new_articles AS (SELECT * {FILL_NULL_FEATURES} FROM scraped_features WHERE page_length_chars > 100),
scaler AS (
    SELECT {render_per_feature("avg({f}) AS mean_{f}, nullif(stddev_samp({f}), 0) AS sd_{f}")},
           {render_per_feature("min({f}) AS min_{f}, max({f}) AS max_{f}")}
    FROM articles
)"""

SUMMARY_STATS = """
    count(value) AS n, avg(value) AS mean, stddev_samp(value) AS stddev,
    min(value) AS min, max(value) AS max"""

# One feature's contribution to the scaled squared distance between the rows aliased ``a`` and ``c``.
DISTANCE_TERM = "coalesce(pow((a.{f} - c.{f}) / sd_{f}, 2), 0)"
DISTANCE = render_per_feature(DISTANCE_TERM, " + ")

CLUSTERED = f"""{ARTICLES},
choices AS (
    SELECT a.*, model_name, cluster_no AS cluster, {DISTANCE} AS distance,
           [{render_per_feature(DISTANCE_TERM)}] AS terms,
           {render_per_feature("pow(a.{f} - c.{f}, 2)", " + ")} AS raw_distance,
           row_number() OVER (PARTITION BY model_name, url_hash ORDER BY distance, cluster_no)
               AS choice
    FROM articles a, model_centres c, scaler
),
clustered AS (SELECT * FROM choices WHERE model_name = 'current' AND choice = 1)"""
