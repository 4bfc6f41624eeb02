"""DuckDB queries for the saved-model jobs; silhouette scores use exact pairwise distances."""

from pagestrata.plans.shared_sql import (
    ARTICLES,
    CLUSTERED,
    DISTANCE,
    FILL_NULL_FEATURES,
    LABEL,
    LATEST_DOCUMENTS,
    FEATURE_COLUMNS_SQL,
    SUMMARY_STATS,
    render_per_feature,
)
from pagestrata.schemas import FEATURES

_SILHOUETTES = f"""{CLUSTERED},
members AS (SELECT * FROM choices WHERE choice = 1),
mean_distances AS (
    SELECT a.model_name, a.url_hash, c.cluster AS other, avg({DISTANCE}) AS mean_distance
    FROM members a, members c, scaler
    WHERE a.model_name = c.model_name AND a.url_hash <> c.url_hash
    GROUP BY ALL
),
compared AS (
    SELECT model_name, url_hash, cluster, min(mean_distance) FILTER (other = cluster) AS a,
           min(mean_distance) FILTER (other <> cluster) AS b,
           first(other ORDER BY mean_distance, other) FILTER (other <> cluster) AS neighbour_cluster
    FROM members LEFT JOIN mean_distances USING (model_name, url_hash) GROUP BY ALL
),
silhouettes AS (
    SELECT *, CASE WHEN a <> b THEN (b - a) / greatest(a, b)
                   WHEN b IS NOT NULL THEN 0 END AS silhouette
    FROM compared
)"""

ASSIGN_SAVED_CENTRES = f"""
WITH {CLUSTERED}
SELECT a.url_hash, a.cluster, a.distance, b.cluster AS second_cluster, b.distance AS second_distance
FROM clustered a
LEFT JOIN (FROM choices WHERE choice = 2) b USING (model_name, url_hash)
"""

EVALUATE_SAVED_MODELS = f"""
WITH {_SILHOUETTES},
clusters AS (
    SELECT c.model_name, cluster_no, count(url_hash) AS n, coalesce(sum(distance), 0) AS squares
    FROM model_centres c LEFT JOIN members m ON m.model_name = c.model_name AND cluster = cluster_no
    GROUP BY ALL
),
models AS (
    SELECT model_name, count(*)::INT AS k, list(n ORDER BY cluster_no) AS cluster_sizes,
           sum(squares) AS wssse
    FROM clusters GROUP BY model_name
)
SELECT *, row_number() OVER (
    ORDER BY round(silhouette, 6) DESC NULLS LAST, k, model_name
) = 1 AS is_best
FROM models
LEFT JOIN (SELECT model_name, avg(silhouette) AS silhouette FROM silhouettes GROUP BY ALL)
USING (model_name)
"""

ARTICLE_SILHOUETTES = f"""
WITH {_SILHOUETTES}
SELECT url_hash, cluster, silhouette, neighbour_cluster
FROM silhouettes WHERE model_name = 'current'
"""

CLUSTER_PROFILES = f"""
WITH {CLUSTERED}
SELECT *, {LABEL} AS label
FROM (
    SELECT cluster, count(*) AS n, 100 * count(*) / (SELECT count(*) FROM articles) AS share_pct,
           {render_per_feature("avg({f}) AS {f}")}
    FROM clustered GROUP BY cluster
)
"""

CLUSTER_EXAMPLES = f"""
WITH {CLUSTERED}
SELECT cluster,
       (row_number() OVER (PARTITION BY cluster ORDER BY distance, url_hash))::INT AS example_no,
       url_hash, title, url, page_length_chars, num_sections, distance
FROM clustered QUALIFY example_no <= 3
"""

CLUSTER_OUTLIERS = f"""
WITH {CLUSTERED}
SELECT cluster,
       (row_number() OVER (PARTITION BY cluster ORDER BY distance DESC, url_hash))::INT
           AS outlier_no,
       url_hash, title, distance,
       100 * distance / nullif(sum(distance) OVER (PARTITION BY cluster), 0) AS error_share_pct,
       {list(FEATURES)}[list_position(terms, list_max(terms))] AS main_feature
FROM clustered QUALIFY outlier_no <= 10
"""

CLUSTER_FEATURE_CONTRAST = f"""
WITH {CLUSTERED},
described AS (
    SELECT cluster, feature, {SUMMARY_STATS}
    FROM (UNPIVOT clustered ON {FEATURE_COLUMNS_SQL} INTO NAME feature VALUE value) GROUP BY cluster, feature
),
base AS (
    SELECT feature, mean FROM described
    WHERE cluster = (SELECT first(cluster ORDER BY n DESC, cluster) FROM described)
)
SELECT d.*, d.mean / nullif(base.mean, 0) AS times_base FROM described d JOIN base USING (feature)
"""

SCALING_ASSIGNMENT_SHIFT = f"""
WITH {CLUSTERED},
pairs AS (
    SELECT min(cluster) FILTER (choice = 1) AS scaled_cluster,
           first(cluster ORDER BY raw_distance, cluster) AS raw_cluster,
           min(page_length_chars) AS chars
    FROM choices WHERE model_name = 'current' GROUP BY url_hash
)
SELECT scaled_cluster, raw_cluster, count(*) AS n,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY scaled_cluster) AS share_pct,
       avg(chars) AS mean_length
FROM pairs GROUP BY scaled_cluster, raw_cluster
"""

CLUSTER_MOVES_AFTER_UPSERT = f"""
WITH {ARTICLES}, {LATEST_DOCUMENTS},
states AS (
    SELECT * {FILL_NULL_FEATURES}, 'before' AS state FROM feature_store
    UNION ALL BY NAME SELECT * {FILL_NULL_FEATURES}, 'after' AS state FROM last_documents
),
placed AS (
    SELECT state, url_hash, if(a.page_length_chars > 100, cluster_no, -1) AS cluster
    FROM states a, model_centres c, scaler WHERE model_name = 'current'
    QUALIFY row_number() OVER (PARTITION BY state, url_hash ORDER BY {DISTANCE}, cluster_no) = 1
)
SELECT coalesce(b.cluster, -2) AS from_cluster, a.cluster AS to_cluster, count(*) AS n
FROM placed a LEFT JOIN (FROM placed WHERE state = 'before') b USING (url_hash)
WHERE a.state = 'after' GROUP BY ALL
"""

EXPORT_CLUSTER_RESULTS = f"""
WITH {CLUSTERED}
SELECT nullif(url, '') AS url, nullif(title, '') AS title, cluster, {FEATURE_COLUMNS_SQL} FROM clustered
"""
