"""Spark session configuration that the jobs are tuned for."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.checkpoint.compress": "true",
    # Allow AQE to optimise a skewed join even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unix domain sockets reduce Python worker latency, which adds up over training iterations.
    "spark.python.unix.domain.socket.enabled": "true",
    # Recording the call site of every column expression costs more than planning a small job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

BATCH_BYTES = 2 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def session_builder() -> SparkSession.Builder:
    """Return a session builder; the deployment sets master, resources and checkpoint directory."""
    return SparkSession.builder.appName("pagestrata").config(map=SETTINGS)


def limit_batches(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python workers, unless a limit is already configured.

    Each batch is copied several times off-heap, and reused workers retain that memory. The
    setting is not restored, because a job's DataFrame is evaluated lazily after the job returns.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
