"""Corpus table schemas, loading and deduplication by document ID."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagestrata.schemas import to_ddl

TABLES = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "benchmark": {"item_id": "bigint", "text": "string"},
}


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the training documents or benchmark items using their declared schema."""
    return spark.read.schema(to_ddl(TABLES[table_name])).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def deduplicate_by_doc_id(docs_df: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the row with the lexicographically greatest text.

    All rows with a null ``doc_id`` are kept. If there are no duplicates, only the IDs are read and
    shuffled.
    """
    with_id_df = docs_df.filter(F.isnotnull("doc_id"))
    if with_id_df.groupBy("doc_id").count().filter(F.col("count") > 1).isEmpty():
        return docs_df
    row = F.struct("*")
    max_row = F.max_by(row, F.struct("text", F.xxhash64(F.to_json(row))))
    deduplicated_df = (
        with_id_df.groupBy("doc_id").agg(max_row.alias("row")).select("row.*")
    )
    return deduplicated_df.union(docs_df.filter(F.isnull("doc_id")))
