"""Run streaming queries over all available data, resuming from the last checkpoint."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from pagestrata.sources.stores import KeyedTable
from pagestrata.workspace import is_local_mode, shuffle_partitions

# State grows with the data, so keep it on disk in RocksDB. Changelog checkpointing uploads only
# each batch's changes, and disabling row count tracking avoids an extra lookup per row.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _stream_settings(spark: SparkSession) -> dict[str, str]:
    unset = (name for name in _STATE_DEFAULTS if spark.conf.get(name, None) is None)
    settings = {name: _STATE_DEFAULTS[name] for name in unset}
    if is_local_mode(spark):
        # Stateful partitions are never coalesced, and each opens its own RocksDB instance.
        num_partitions = min(
            shuffle_partitions(spark), spark.sparkContext.defaultParallelism
        )
        settings["spark.sql.shuffle.partitions"] = str(num_partitions)
    return settings


@contextmanager
def _temporary_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, which a streaming query copies when it starts."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _run_to_completion(
    spark: SparkSession, writer: DataStreamWriter, path: str
) -> None:
    writer = writer.option("checkpointLocation", f"{path}.progress").trigger(
        availableNow=True
    )
    with _temporary_settings(spark, _stream_settings(spark)):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def for_each_batch(
    stream: DataFrame, path: str, handler: Callable[[DataFrame, str], object]
) -> None:
    """Call ``handler`` with each micro-batch and its label to update the table at ``path``.

    A restart can replay the last batch with the same label, so ``handler`` must be idempotent.
    """
    writer = stream.writeStream.outputMode("update")
    writer = writer.foreachBatch(
        lambda batch, batch_id: handler(batch, f"batch{batch_id}")
    )
    _run_to_completion(stream.sparkSession, writer, path)


def append_stream(stream: DataFrame, path: str) -> DataFrame:
    """Append each row exactly once to a Parquet table, and return the table."""
    spark = stream.sparkSession
    _run_to_completion(
        spark, stream.writeStream.format("parquet").option("path", path), path
    )
    return spark.read.schema(stream.schema).parquet(path)


def upsert_aggregates(stream: DataFrame, path: str, *keys: str) -> DataFrame:
    """Upsert each micro-batch's updated aggregates into a keyed table, and return the table."""
    table = KeyedTable(
        stream.sparkSession, path, dict(stream.dtypes), keys, null_keys=True
    )
    for_each_batch(stream, path, lambda updates, _: table.put(updates))
    return table.read()
