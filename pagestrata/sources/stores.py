"""Crash-safe Parquet tables that support appends and upserts.

A table consists of a few immutable parts, listed in its latest manifest. Each write adds one part,
so its cost is proportional to the size of the change. When there are too many parts, the newest are
compacted; an older part is included only if the newer ones reach a set fraction of its size.
Upserts are idempotent. So is retrying the last append if it has a label, such as a micro-batch ID.
"""

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagestrata.operators.keyed import last_per_key, bloom_prefilter, bloom_anti_join
from pagestrata.schemas import FEATURES, NUMERIC_FEATURES, TABLES, Columns, to_ddl
from pagestrata.sources.files import Manifests
from pagestrata.sources.reports import compute_totals
from pagestrata.sources.tables import read_table
from pagestrata.workspace import observe_metrics, create_local_dataframe

MAX_PARTS = 16
# Compaction includes a part if it has at most this many times the rows of all newer parts combined.
MERGE_RATIO = 4
# Target rows per bucket. The parts of a keyed table are hash-partitioned into buckets by key.
BUCKET_ROWS = 1_000_000
MAX_BUCKETS = 1 << 16

_STORES = {
    # Links loaded from a link file record their source file and position.
    "link_store": {**TABLES["link_store"], "file_id": "bigint", "link_pos": "int"},
    # Corrections can produce fractional features. ``doc_seq`` comes from the last saved document.
    "feature_store": {
        **TABLES["feature_store"],
        **NUMERIC_FEATURES,
        "doc_seq": "bigint",
    },
}


class KeyViolation(ValueError):
    """Raised when a write would add a duplicate or null key to a keyed table."""


class _Table:
    def __init__(self, spark: SparkSession, path: str, columns: Columns):
        self.spark = spark
        self.path = path
        self.columns = columns
        self.manifests = Manifests(spark, path)

    def start_from(self, rows: DataFrame) -> Self:
        """Initialize a new table with ``rows``; do nothing if the table already exists."""
        if not self.manifests.latest():
            self._add(rows, size=rows.count())
        return self

    def _parts(self) -> list[dict]:
        return self.manifests.latest().get("parts", [])

    def _scan(self, parts: Sequence[Mapping], **extra_columns: str) -> DataFrame:
        columns = {**self.columns, **extra_columns}
        if not parts:
            return create_local_dataframe(self.spark, [], columns)
        paths = (f"{self.path}/{part['folder']}" for part in parts)
        return self.spark.read.schema(to_ddl(columns)).parquet(
            *paths, recursiveFileLookup=True
        )

    def _conformed(self, rows: DataFrame) -> DataFrame:
        """Cast columns to the table schema, adding any missing columns as nulls."""
        exprs = dict.fromkeys(self.columns, F.lit(None)) | {
            c: F.col(c) for c in rows.columns
        }
        return rows.withColumns(
            {name: exprs[name].cast(dtype) for name, dtype in self.columns.items()}
        )

    def _add(
        self, rows: DataFrame, label: str | None = None, size: int = 0
    ) -> list[dict]:
        """Commit the rows as a new part and return its metadata; empty input adds no part."""
        parts = self._parts()
        new_parts = self._write(self._conformed(rows), size)
        if new_parts and len(parts) >= MAX_PARTS:
            start = len(parts) - 2
            sizes = [part["rows"] for part in parts]
            while start and sizes[start - 1] <= MERGE_RATIO * sum(sizes[start:]):
                start -= 1
            parts = parts[:start] + self._write(
                self._merged(parts[start:]), sum(sizes[start:])
            )
        if new_parts or not self.manifests.latest():
            self.manifests.commit({"label": label, "parts": parts + new_parts})
        return new_parts

    def _write(self, rows: DataFrame, size: int) -> list[dict]:
        """Write one part, or none if the input is empty. ``size`` is the estimated row count."""
        with self.manifests.staging() as (folder, finalize):
            metadata = self._save(rows, folder, size)
            return [{"folder": finalize(), **metadata}] if metadata["rows"] else []

    def _save(self, rows: DataFrame, folder: str, size: int) -> dict:
        rows, observation = observe_metrics(
            rows.select(*self.columns), rows=F.count("*")
        )
        rows.write.parquet(folder)
        return observation.get

    def _merged(self, parts: Sequence[Mapping]) -> DataFrame:
        return self._scan(parts)


class AppendTable(_Table):
    """An append-only table with no key and no row deduplication."""

    def append(self, rows: DataFrame, label: str | None = None) -> int:
        """Append the rows and return the number of rows added."""
        if label and label == self.manifests.latest().get("label"):
            return 0
        return sum(part["rows"] for part in self._add(rows, label))

    def read(self) -> DataFrame:
        """Return all rows."""
        return self._scan(self._parts())


class KeyedTable(_Table):
    """A merge-on-read table with one row per key, in which later parts override earlier ones."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Columns,
        keys: Sequence[str],
        null_keys: bool = False,
    ):
        super().__init__(spark, path, columns)
        self.keys = list(keys)
        self.null_keys = null_keys

    def read(self) -> DataFrame:
        """Return the latest row for each key, without shuffling the oldest (largest) part."""
        return self._merged(self._parts())

    def lookup(self, keys_df: DataFrame, *columns: str) -> DataFrame:
        """Look up ``columns`` for the keys in ``keys_df``, scanning only the matching buckets."""
        keys_df = keys_df.select(*self.keys)
        buckets = max((part["buckets"] for part in self._parts()), default=1)
        bucket_counts = dict(keys_df.groupBy(self._bucket(buckets)).count().collect())
        pruned_layers = [self._narrowed(part, bucket_counts) for part in self._parts()]
        history = self._history(pruned_layers).select(*self.keys, *columns, "_layer")
        history = bloom_prefilter(
            history, keys_df, self.keys, sum(bucket_counts.values())
        )
        join_condition = [history[key].eqNullSafe(keys_df[key]) for key in self.keys]
        return self._newest(history.join(keys_df, join_condition, "left_semi"))

    def put(self, rows: DataFrame) -> DataFrame:
        """Upsert whole rows, one per key, and return the written rows with all their columns."""
        return self._scan(self._add(rows), **dict(self._conformed(rows).dtypes))

    def _bucket(self, buckets: int) -> Column:
        return F.pmod(F.hash(*self.keys), F.lit(buckets))

    def _narrowed(
        self, part: Mapping, bucket_counts: Mapping[int, int]
    ) -> list[Mapping]:
        """Prune a part to the requested buckets.

        The number of buckets is a power of two, so each finer bucket maps to one coarser bucket.
        """
        if part["buckets"] == 1:
            return [part]
        buckets = {bucket % part["buckets"] for bucket in bucket_counts} - set(
            part["empty"]
        )
        return [{"folder": f"{part['folder']}/bucket={bucket}"} for bucket in buckets]

    def _history(self, layers: Sequence[Sequence[Mapping]]) -> DataFrame:
        scans = (
            self._scan(parts).withColumn("_layer", F.lit(i))
            for i, parts in enumerate(layers)
        )
        return reduce(DataFrame.union, scans, self._scan([], _layer="int"))

    def _newest(self, history: DataFrame) -> DataFrame:
        return last_per_key(history, self.keys, ["_layer"]).drop("_layer")

    def _merged(self, parts: Sequence[Mapping]) -> DataFrame:
        base, deltas = self._scan(parts[:1]), parts[1:]
        if not deltas:
            return base
        delta_row_count = sum(part["rows"] for part in deltas)
        unchanged = bloom_anti_join(
            base, self._scan(deltas), self.keys, delta_row_count
        )
        history = self._history([[part] for part in deltas])
        return unchanged.unionByName(
            self._newest(history) if deltas[1:] else self._scan(deltas)
        )

    def _save(self, rows: DataFrame, folder: str, size: int) -> dict:
        """Write a part and validate its keys; validating every part keeps the whole table valid."""
        buckets = min(
            MAX_BUCKETS, 1 << math.ceil(math.log2(max(size / BUCKET_ROWS, 1)))
        )
        if buckets == 1:
            rows.write.parquet(folder)
        else:
            bucketed = rows.withColumn("bucket", self._bucket(buckets))
            bucketed.repartition(buckets, *self.keys).write.partitionBy(
                "bucket"
            ).parquet(folder)
        written = self.spark.read.schema(rows.schema).parquet(
            folder, recursiveFileLookup=True
        )
        is_invalid_key = F.col("count") > 1
        for key in [] if self.null_keys else self.keys:
            is_invalid_key |= F.isnull(key)
        stats = compute_totals(
            written.groupBy(*self.keys).count(),
            rows=F.count("*"),
            used=F.collect_set(self._bucket(buckets)),
            example=F.max(F.when(is_invalid_key, F.struct(*self.keys))),
        )
        if stats["example"]:
            raise KeyViolation(
                f"repeated or null key in {self.path}: {stats['example'].asDict()}"
            )
        empty_buckets = sorted(set(range(buckets)) - set(stats["used"]))
        return {"rows": stats["rows"], "buckets": buckets, "empty": empty_buckets}


def _open_store(
    spark: SparkSession, out_dir: str, name: str
) -> AppendTable | KeyedTable:
    if name == "link_store":
        return AppendTable(spark, f"{out_dir}/{name}", _STORES[name])
    return KeyedTable(spark, f"{out_dir}/{name}", _STORES[name], ["url_hash"])


def open_link_store(spark: SparkSession, data_dir: str, out_dir: str) -> AppendTable:
    """Open the link store in ``out_dir``, initializing it from the input table on first use."""
    initial_rows = read_table(spark, data_dir, "link_store")
    return _open_store(spark, out_dir, "link_store").start_from(initial_rows)


def open_feature_store(spark: SparkSession, data_dir: str, out_dir: str) -> KeyedTable:
    """Open the feature store in ``out_dir``, initializing it from the input table on first use."""
    initial_rows = read_table(spark, data_dir, "feature_store")
    return _open_store(spark, out_dir, "feature_store").start_from(initial_rows)


def append_load(
    store: AppendTable, links: DataFrame, *order_by: str
) -> tuple[int, int]:
    """Append links as one load, assigning increasing link IDs in ``order_by`` order.

    Return the previous row count and the number of rows added.
    """
    stats = compute_totals(
        store.read(), rows=F.count("*"), link=F.max("link_id"), load=F.max("load_id")
    )
    new_links = links.orderBy(*order_by).withColumns(
        {
            "link_id": F.monotonically_increasing_id() + (stats["link"] or 0) + 1,
            "load_id": F.lit((stats["load"] or 0) + 1),
        }
    )
    return stats["rows"], store.append(new_links)


def with_integer_features(documents: DataFrame) -> DataFrame:
    """Round stored features to integer counts; values outside the int range become null."""
    return documents.withColumns(
        {name: F.round(name).try_cast("int") for name in FEATURES}
    )


def read_store(
    spark: SparkSession, data_dir: str, out_dir: str | None, name: str
) -> DataFrame:
    """Read a store from ``out_dir``, falling back to the input table if no job has written it."""
    if out_dir and (store := _open_store(spark, out_dir, name)).manifests.latest():
        return store.read()
    return read_table(spark, data_dir, name)
