"""DuckDB queries for the feature profiling and scaling jobs."""

from pagestrata.plans.shared_sql import (
    ARTICLES,
    FEATURE_NAMES,
    SITE,
    FEATURE_COLUMNS_SQL,
    SUMMARY_STATS,
    render_per_feature,
)

_STANDARDISED_VECTOR = (
    f"[{render_per_feature('coalesce(({f} - mean_{f}) / sd_{f}, 0)')}]"
)
_UNPIVOTED_FEATURES = f"""
{FEATURE_NAMES} LEFT JOIN (
    UNPIVOT (SELECT *, page_length_chars AS chars FROM articles) ON {FEATURE_COLUMNS_SQL}
    INTO NAME feature VALUE value
) USING (feature)"""

DESCRIBE_FEATURES = f"WITH {ARTICLES} SELECT feature, {SUMMARY_STATS} FROM {_UNPIVOTED_FEATURES} GROUP BY feature"

STANDARDIZE_FEATURES = f"""
WITH {ARTICLES}
SELECT url_hash, [{FEATURE_COLUMNS_SQL}] AS features_raw, {_STANDARDISED_VECTOR} AS features FROM articles, scaler
"""

SCALE_NEW_DOCUMENTS = f"""
WITH {ARTICLES}
SELECT doc_seq, url_hash, {_STANDARDISED_VECTOR} AS features,
       {render_per_feature("if({f} < min_{f} OR {f} > max_{f}, 1, 0)", " + ")} AS outside_range
FROM new_articles, scaler
"""

FEATURE_COMPLETENESS = f"""
SELECT site, field, count(*) AS documents, count(*) - count(value) AS "nulls",
       count(*) FILTER (value = '') AS empties,
       100 * avg((coalesce(value, '') = '')::INT) AS missing_pct
FROM (SELECT {SITE} AS site, COLUMNS(*)::VARCHAR FROM feature_store)
UNPIVOT INCLUDE NULLS (value FOR field IN (title, scraped_at, first_paragraph, has_infobox, {FEATURE_COLUMNS_SQL}))
GROUP BY site, field
"""

FEATURE_VARIANCE_SHARES = f"""
WITH {ARTICLES}
SELECT feature, var_samp(value) AS variance,
       100 * var_samp(value) / nullif(sum(var_samp(value)) OVER (), 0) AS share_pct,
       if(var_samp(value) * var_samp(chars) > 0, corr(value, chars), NULL) AS length_correlation
FROM {_UNPIVOTED_FEATURES} GROUP BY feature
"""
