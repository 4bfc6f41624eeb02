"""Schemas for the feature document and the input tables."""

from collections.abc import Mapping

Columns = Mapping[str, str]

# The clustering features, in vector order.
FEATURES = (
    "page_length_chars",
    "num_sections",
    "num_references",
    "num_categories",
    "num_images",
    "num_infobox_rows",
)
NUMERIC_FEATURES = dict.fromkeys(FEATURES, "double")

# Fields extracted from an article's HTML.
PAGE_FIELDS = {
    "first_paragraph": "string",
    "page_length_chars": "int",
    "num_sections": "int",
    "num_references": "int",
    "has_infobox": "boolean",
    "num_infobox_rows": "int",
    "num_categories": "int",
    "num_images": "int",
}

DOCUMENT_COLUMNS = {
    "url_hash": "string",
    "title": "string",
    "url": "string",
    "scraped_at": "timestamp_ntz",
    **PAGE_FIELDS,
}

LINK_COLUMNS = {"title": "string", "url": "string"}

TABLES = {
    "harvest_requests": {
        "request_id": "bigint",
        "start_url": "string",
        "target_count": "int",
    },
    "listing_pages": {"url": "string", "fetched_at": "timestamp_ntz", "html": "string"},
    "article_pages": {
        "page_id": "bigint",
        "url": "string",
        "fetched_at": "timestamp_ntz",
        "html": "string",
    },
    "link_files": {
        "file_id": "bigint",
        "written_at": "timestamp_ntz",
        "json_text": "string",
    },
    "link_store": {
        "link_id": "bigint",
        "load_id": "bigint",
        "saved_at": "timestamp_ntz",
        **LINK_COLUMNS,
    },
    "feature_store": {**DOCUMENT_COLUMNS, "store_id": "bigint"},
    "scraped_features": {"doc_seq": "bigint", "batch_id": "bigint", **DOCUMENT_COLUMNS},
    "feature_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "line_text": "string",
    },
    "scrape_runs": {
        "run_id": "bigint",
        "experiment": "string",
        "started_at": "timestamp_ntz",
        "headless": "boolean",
        "strict_waits": "boolean",
        "delay_min": "double",
        "delay_max": "double",
    },
    "fetch_attempts": {
        "attempt_id": "bigint",
        "run_id": "bigint",
        "url": "string",
        "started_at": "timestamp_ntz",
        "elapsed_s": "double",
        "status": "string",
        "paragraph_missing": "boolean",
        "error_text": "string",
    },
    "model_centres": {"model_name": "string", "cluster_no": "int", **NUMERIC_FEATURES},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "embeddings": {"vec_id": "bigint", "embedding": "array<float>", "label": "int"},
}


def to_ddl(columns: Columns) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
