"""Jobs that profile and scale the features of stored articles."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagestrata.functions.rates import percent
from pagestrata.functions.urls import site
from pagestrata.operators.cleaning import clean
from pagestrata.operators.statistics import (
    Scaler,
    stable_stddev,
    aggregate_per_column,
    approx_quantiles,
    summary,
)
from pagestrata.schemas import DOCUMENT_COLUMNS, FEATURES
from pagestrata.sources.prepared import read_stored_articles
from pagestrata.sources.stores import read_store
from pagestrata.sources.tables import read_table


def describe_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the count, mean, standard deviation, minimum and maximum of each feature."""
    return aggregate_per_column(read_stored_articles(spark, data_dir, out_dir), summary)


def approx_feature_quantiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate each feature's quartiles and 99th percentile, since the mean alone is misleading."""
    return aggregate_per_column(
        read_stored_articles(spark, data_dir, out_dir),
        lambda feature: [
            F.count("*").alias("n"),
            *approx_quantiles(feature, 25, 50, 75, 99),
        ],
    )


def standardize_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the raw and standardized feature vectors for each article.

    Standardized values are z-scores using the sample standard deviation, or 0 for constant features.
    """
    articles = read_stored_articles(spark, data_dir, out_dir)
    scaled = Scaler.fit(articles).standardised().alias("features")
    return articles.select("url_hash", F.col("features").alias("features_raw"), scaled)


def scale_new_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Standardize new documents with a scaler fitted on the store, and count out-of-range features.

    The scaler is not refitted, so a document's vector does not depend on the rest of its batch.
    """
    scaler = Scaler.fit(read_stored_articles(spark, data_dir, out_dir))
    ranges = zip(FEATURES, scaler.min.tolist(), scaler.max.tolist()) if scaler.n else []
    out_of_range = [
        (~F.col(name).between(low, high)).cast("int") for name, low, high in ranges
    ]
    return clean(read_table(spark, data_dir, "scraped_features")).select(
        "doc_seq",
        "url_hash",
        scaler.standardised().alias("features"),
        sum(out_of_range, F.lit(0)).alias("outside_range"),
    )


def feature_completeness(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count null and empty values in the feature store, per site and field.

    All documents are included, even short ones. Zero and false are not treated as missing.
    """

    def count_missing(field: str) -> list[Column]:
        is_empty = (
            F.col(field) == "" if DOCUMENT_COLUMNS[field] == "string" else F.lit(False)
        )
        return [
            F.count("*").alias("documents"),
            F.count_if(F.isnull(field)).alias("nulls"),
            F.count_if(is_empty).alias("empties"),
        ]

    fields = [name for name in DOCUMENT_COLUMNS if name not in ("url", "url_hash")]
    store = read_store(spark, data_dir, out_dir, "feature_store").select("*", site())
    missing_pct = percent(F.col("nulls") + F.col("empties"), "documents")
    return aggregate_per_column(
        store, count_missing, ["site"], fields, "field"
    ).withColumn("missing_pct", missing_pct)


def feature_variance_shares(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each feature's share of total unscaled variance and correlation with page length."""
    length_col = "page_length_chars"
    stddevs = {name: stable_stddev(name) for name in FEATURES}
    total_variance = sum(stddev**2 for stddev in stddevs.values())

    def build_variance_aggs(feature: str) -> list[Column]:
        variance = stddevs[feature] ** 2
        stddev_product = stddevs[feature] * stddevs[length_col]
        return [
            variance.alias("variance"),
            percent(variance, total_variance).alias("share_pct"),
            F.try_divide(F.covar_samp(feature, length_col), stddev_product).alias(
                "length_correlation"
            ),
        ]

    return aggregate_per_column(
        read_stored_articles(spark, data_dir, out_dir), build_variance_aggs
    )
