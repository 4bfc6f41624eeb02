"""DuckDB reference queries for streaming statistics and assignments after all documents arrive."""

from pagestrata.plans.lines_sql import CLEAN_FEATURE_LINES
from pagestrata.plans.shared_sql import (
    ARTICLES,
    DISTANCE,
    FEATURE_NAMES,
    FEATURE_COLUMNS_SQL,
    SUMMARY_STATS,
)

STREAM_FEATURE_STATISTICS = f"""
WITH kept AS ({CLEAN_FEATURE_LINES})
SELECT feature, {SUMMARY_STATS}
FROM {FEATURE_NAMES} LEFT JOIN (UNPIVOT kept ON {FEATURE_COLUMNS_SQL} INTO NAME feature VALUE value) USING (feature)
GROUP BY feature
"""

STREAM_ASSIGN_CLUSTERS = f"""
WITH {ARTICLES}
SELECT doc_seq, url_hash, cluster_no AS cluster, {DISTANCE} AS distance
FROM new_articles a, model_centres c, scaler WHERE model_name = 'current'
QUALIFY row_number() OVER (PARTITION BY doc_seq ORDER BY distance, cluster_no) = 1
"""
