"""Deduplication, upserts and partial updates for loading feature documents into a keyed store."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagestrata.operators.keyed import first_per_key, last_per_key

UPSERT_KEY = "url_hash"


def last_documents(documents: DataFrame) -> DataFrame:
    """Return the latest document for each upsert key, dropping documents with a null key."""
    return last_per_key(
        documents.filter(F.isnotnull(UPSERT_KEY)), [UPSERT_KEY], ["doc_seq"]
    )


def find_new_documents(documents: DataFrame, store: DataFrame) -> DataFrame:
    """Return the earliest document for each upsert key that is not in the store."""
    first_documents = first_per_key(
        documents.filter(F.isnotnull(UPSERT_KEY)), [UPSERT_KEY], ["doc_seq"]
    )
    return first_documents.join(store.select(UPSERT_KEY), UPSERT_KEY, "left_anti")


def build_upsert_rows(documents: DataFrame, store: DataFrame) -> DataFrame:
    """Add the upsert ``action`` and any existing ``store_id``. Document keys must be unique."""
    existing = store.select(UPSERT_KEY, "store_id", F.lit("updated").alias("action"))
    return documents.join(existing, UPSERT_KEY, "left").fillna({"action": "inserted"})


def merge_patches(
    patches: DataFrame, fields: Sequence[str], order_by: str
) -> DataFrame:
    """Merge each key's patches into one row, with their count in ``patches``.

    A patch sets a field, possibly to null, if its ``has_<field>`` column is true. Each field takes
    its value from the last such patch, ordered by ``order_by``.
    """
    return patches.groupBy(UPSERT_KEY).agg(
        F.count("*").alias("patches"),
        *(F.bool_or(f"has_{name}").alias(f"has_{name}") for name in fields),
        *(
            F.max_by(name, F.when(F.col(f"has_{name}"), F.col(order_by))).alias(
                f"new_{name}"
            )
            for name in fields
        ),
    )


def apply_patches(
    merged_patches: DataFrame, store: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Apply the output of ``merge_patches``, returning each key's new row and ``patches`` count."""
    patched_cols = {
        name: F.expr(f"if(has_{name}, new_{name}, {name})") for name in fields
    }
    return (
        merged_patches.join(store, UPSERT_KEY, "left")
        .withColumns(patched_cols)
        .select(*store.columns, "patches")
    )
