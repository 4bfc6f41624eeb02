"""Jobs that load, validate and export the feature store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagestrata.functions.urls import has_url
from pagestrata.operators import upserts
from pagestrata.operators.costly import ensure_min_partitions
from pagestrata.operators.keyed import salted_join, bloom_anti_join
from pagestrata.operators.ordered import with_running_total
from pagestrata.operators.upserts import UPSERT_KEY
from pagestrata.schemas import FEATURES, NUMERIC_FEATURES
from pagestrata.sources.exports import read_documents, write_documents
from pagestrata.sources.feature_lines import parse_lines
from pagestrata.sources.reports import compute_totals, write_report
from pagestrata.sources.stores import (
    open_feature_store,
    read_store,
    with_integer_features,
)
from pagestrata.sources.tables import read_table
from pagestrata.workspace import cached, output_folder

# Fields that a partial update may overwrite.
CORRECTABLE_FIELDS = {"title": "string", **NUMERIC_FEATURES}


def export_feature_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the feature store as JSON Lines for downstream clustering, and read it back.

    Nulls are written explicitly to distinguish missing values from empty strings. The internal
    ``store_id`` is not exported, and fractional feature values from corrections are rounded.
    """
    out_dir = output_folder(spark, out_dir)
    stored = read_store(spark, data_dir, out_dir, "feature_store")
    row_count = write_documents(with_integer_features(stored), f"{out_dir}/features")
    write_report(spark, out_dir, "feature_export", {"rows_exported": row_count})
    return read_documents(spark, f"{out_dir}/features")


def upsert_feature_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Idempotently upsert scraped documents into the feature store.

    The latest document per key by ``doc_seq`` overwrites all fields, and null keys count as
    errors. Returns the store, with each row's ``action``: 'inserted', 'updated' or 'kept'.
    """
    out_dir = output_folder(spark, out_dir)
    store = open_feature_store(spark, data_dir, out_dir)
    documents = read_table(spark, data_dir, "scraped_features").drop("batch_id")
    snapshot = store.read()
    existing = store.lookup(documents, "store_id")
    changes = store.put(
        upserts.build_upsert_rows(upserts.last_documents(documents), existing)
    )

    input_totals = compute_totals(
        documents, keyed=F.count(UPSERT_KEY), errors=F.count_if(F.isnull(UPSERT_KEY))
    )
    change_totals = compute_totals(
        changes, rows=F.count("*"), saved=F.count_if(F.col("action") == "inserted")
    )
    counts = {
        "saved": change_totals["saved"],
        "updated": input_totals["keyed"] - change_totals["saved"],
    }
    write_report(spark, out_dir, "upsert", {**counts, "errors": input_totals["errors"]})
    unchanged = bloom_anti_join(
        snapshot, changes, [UPSERT_KEY], change_totals["rows"]
    ).withColumn("action", F.lit("kept"))
    return with_integer_features(unchanged.unionByName(changes)).drop("doc_seq")


def upsert_partial_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply partial JSON updates, overwriting only the fields provided, including explicit nulls.

    Lines are applied in ``line_id`` order. Malformed lines and lines without a key count as errors.
    """
    out_dir = output_folder(spark, out_dir)
    store = open_feature_store(spark, data_dir, out_dir)
    lines = read_table(spark, data_dir, "feature_lines")
    presence_flags = {
        f"has_{name}": F.isnotnull(f"document.{name}") for name in CORRECTABLE_FIELDS
    }
    parsed = parse_lines(
        ensure_min_partitions(lines, "line_id"),
        {UPSERT_KEY: "string", **CORRECTABLE_FIELDS},
        keep_kinds=True,
    )
    patches = parsed.filter(F.isnotnull(UPSERT_KEY)).withColumns(presence_flags)
    snapshot = store.read()
    with cached(
        upserts.merge_patches(patches, list(CORRECTABLE_FIELDS), "line_id")
    ) as merged_patches:
        existing = store.lookup(
            merged_patches, *(name for name in store.columns if name != UPSERT_KEY)
        )
        changes = store.put(
            upserts.apply_patches(merged_patches, existing, list(CORRECTABLE_FIELDS))
        )

    change_totals = compute_totals(
        changes, rows=F.count("*"), applied=F.zeroifnull(F.sum("patches"))
    )
    counts = {
        "applied": change_totals["applied"],
        "errors": lines.count() - change_totals["applied"],
    }
    write_report(spark, out_dir, "corrections", counts)
    unchanged = bloom_anti_join(
        snapshot, changes, [UPSERT_KEY], change_totals["rows"]
    ).withColumn("patches", F.lit(0))
    merged = unchanged.unionByName(changes).withColumnRenamed(
        "patches", "lines_applied"
    )
    return merged.select(UPSERT_KEY, "store_id", *CORRECTABLE_FIELDS, "lines_applied")


def insert_absent_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert the first document for each new key and return the outcome of every input document.

    ``outcome`` is 'saved', 'duplicate' (a later document with the same new key), 'already_stored'
    or 'no_key'. Existing rows are never updated.
    """
    out_dir = output_folder(spark, out_dir)
    store = open_feature_store(spark, data_dir, out_dir)
    documents = read_table(spark, data_dir, "scraped_features").drop("batch_id")
    existing = store.lookup(documents, "page_length_chars")
    inserted = store.put(upserts.find_new_documents(documents, existing))
    insert_count = inserted.count()
    write_report(
        spark,
        out_dir,
        "insert",
        {"saved": insert_count, "errors": documents.count() - insert_count},
    )

    stored = inserted.unionByName(existing, allowMissingColumns=True).select(
        UPSERT_KEY,
        F.col("doc_seq").alias("saved_seq"),
        F.round("page_length_chars").try_cast("int").alias("stored_length"),
    )
    outcome = (
        F.when(F.isnull(UPSERT_KEY), "no_key")
        .when(F.isnull("saved_seq"), "already_stored")
        .when(F.col("saved_seq") == F.col("doc_seq"), "saved")
        .otherwise("duplicate")
    )
    joined = salted_join(documents, stored, [UPSERT_KEY], "doc_seq")
    return joined.select(
        "doc_seq", UPSERT_KEY, outcome.alias("outcome"), "stored_length"
    )


def upsert_batch_counters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each batch's insert, update and error counts, and the resulting store row count.

    Nothing is written. The counts simulate upserting one document at a time in ``doc_seq`` order,
    so a new key that appears twice counts as one insert and one update.
    """
    store = read_store(spark, data_dir, out_dir, "feature_store")
    documents = read_table(spark, data_dir, "scraped_features").select(
        "doc_seq", "batch_id", UPSERT_KEY
    )
    inserts = (
        upserts.find_new_documents(documents, store)
        .drop(UPSERT_KEY)
        .withColumn("saved", F.lit(1))
    )
    batch_ends = documents.groupBy("batch_id").agg(
        F.max("doc_seq").alias("doc_seq"),
        F.lit(0).alias("saved"),
        F.count("*").alias("documents"),
        F.count(UPSERT_KEY).alias("keyed"),
    )
    # Batches interleave, so track store growth with a global running total. Insert events have a
    # null "documents" value, so they sort before their batch's end event.
    events = batch_ends.unionByName(inserts, allowMissingColumns=True)
    events = with_running_total(
        events, [], ["doc_seq", "documents"], F.col("saved"), "growth"
    )
    return events.groupBy("batch_id").agg(
        F.sum("documents").alias("documents"),
        F.sum("saved").alias("saved"),
        (F.sum("keyed") - F.sum("saved")).alias("updated"),
        (F.sum("documents") - F.sum("keyed")).alias("errors"),
        (F.max("growth") + store.count()).alias("store_rows"),
    )


def store_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count rows and duplicate URLs in the link store and the feature store."""
    tables = {"raw_articles": "link_store", "clean_features": "feature_store"}
    links, documents = (
        read_store(spark, data_dir, out_dir, table).select(
            "url", F.lit(store).alias("store")
        )
        for store, table in tables.items()
    )
    count_exprs = (F.count_if(F.col("store") == store).alias(store) for store in tables)
    url_counts = links.unionByName(documents).groupBy("url").agg(*count_exprs)
    url_present = has_url()
    summaries = (
        F.struct(
            F.lit(store).alias("store"),
            F.sum(store).alias("row_count"),
            F.sum(F.when(~url_present, F.col(store))).alias("without_url"),
            F.count_if(url_present & (F.col(store) > 0)).alias("distinct_urls"),
            F.sum(F.when(url_present & (F.col(store) > 0), F.col(store) - 1)).alias(
                "repeats"
            ),
            F.count_if(url_present & (F.least(*tables) > 0)).alias("urls_in_both"),
        )
        for store in tables
    )
    return (
        url_counts.agg(F.array(*summaries).alias("stores"))
        .select(F.inline("stores"))
        .fillna(0)
    )


def unique_key_violations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find keys that would violate a unique constraint if incoming documents were inserted as is.

    Null is treated as a key value. ``versions`` is the number of distinct feature sets per key.
    """
    stored = read_store(spark, data_dir, out_dir, "feature_store")
    incoming = read_table(spark, data_dir, "scraped_features")
    flagged = stored.withColumn("stored", F.lit(True))
    by_key = flagged.unionByName(incoming, allowMissingColumns=True).groupBy(UPSERT_KEY)
    return by_key.agg(
        F.count("*").alias("copies"),
        F.count_distinct(F.struct(*FEATURES)).alias("versions"),
        (F.count("stored") > 0).alias("in_store"),
        F.min("scraped_at").alias("first_scraped_at"),
        F.max("scraped_at").alias("last_scraped_at"),
    ).filter(F.col("copies") > 1)


def audit_url_hashes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find stored documents whose key differs from their URL hash, since upserts would miss them.

    ``expected_taken`` indicates that another document already has the expected key, so fixing the
    row would cause a key collision.
    """
    store = read_store(spark, data_dir, out_dir, "feature_store")
    expected_hash = F.col("expected_hash")
    hashed = store.select(UPSERT_KEY, "url", F.md5("url").alias("expected_hash"))
    existing_keys = store.select(
        F.col(UPSERT_KEY).alias("expected_hash"), F.lit(True).alias("expected_taken")
    )
    mismatch_reason = (
        F.when(F.isnull("url"), "no_url")
        .when(
            F.translate(UPSERT_KEY, "ABCDEF", "abcdef") == expected_hash, "letter_case"
        )
        .otherwise("other")
    )
    return (
        salted_join(
            hashed.filter(~expected_hash.eqNullSafe(F.col(UPSERT_KEY))),
            existing_keys,
            ["expected_hash"],
            UPSERT_KEY,
        )
        .select(
            UPSERT_KEY,
            "url",
            expected_hash,
            mismatch_reason.alias("problem"),
            "expected_taken",
        )
        .fillna({"expected_taken": False})
    )
