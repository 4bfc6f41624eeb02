"""Jobs that run the corpus operators on a directory of tables with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagestrata.llm.corpus import read_corpus
from pagestrata.llm.decontamination import flag_contaminated
from pagestrata.llm.language import fit_language_model, identify_languages
from pagestrata.llm.minmax import SimilarityConfig
from pagestrata.llm.mixing import mix_documents
from pagestrata.llm.near_duplicates import group_near_duplicates
from pagestrata.llm.quality import assess_quality
from pagestrata.llm.salvage import describe_pages, read_warc
from pagestrata.llm.secrets import BASE_RULES, find_secrets
from pagestrata.llm.sharding import assign_shards
from pagestrata.llm.substrings import remove_repeated_substrings
from pagestrata.llm.tokens import count_tokens
from pagestrata.llm.warc import write_warc
from pagestrata.sources.tables import read_table
from pagestrata.workspace import output_folder, write_scratch_table

TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2_048
HELD_OUT_ONE_IN = 5


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages and return per-document word counts and a hash of the output."""
    normalized_text = F.trim(F.regexp_replace("text", r"[\t-\r ]{2,}|[\t-\r]", " "))
    deduped = remove_repeated_substrings(read_corpus(spark, data_dir))
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's secrets per base rule and list the spans detected by all rules."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def compression_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's word statistics, compression ratios and quality filter result."""
    assessed = assess_quality(read_corpus(spark, data_dir))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    leading_cols = ["doc_id", *count_cols, "base_failed", "kept"]
    return assessed.select(
        *leading_cols, *(c for c in assessed.columns if c not in leading_cols)
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's calibrated sampling probability and whether it was sampled."""
    return mix_documents(read_corpus(spark, data_dir)).drop("document")


def warc_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC to a new directory, read them back, and log any gaps alongside."""
    out_dir = output_folder(spark, out_dir)
    write_warc(read_table(spark, data_dir, "pages"), f"{out_dir}/archives")
    entries = write_scratch_table(
        describe_pages(read_warc(spark, f"{out_dir}/archives"))
    )
    gaps = entries.filter(F.isnotnull("fault")).select(
        "archive", "start", "end", "fault"
    )
    gaps.write.parquet(f"{out_dir}/archive_gaps")
    records = entries.filter(F.isnull("fault"))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context window."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    counts = count_tokens(read_corpus(spark, data_dir), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates by word bigram similarity and mark one per cluster to keep."""
    return group_near_duplicates(
        read_corpus(spark, data_dir), SimilarityConfig(shingle_words=2)
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on 80% of the documents and run it on all of them."""
    docs = read_corpus(spark, data_dir)
    fold = F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_ONE_IN
    predictions = identify_languages(docs, fit_language_model(docs.filter(fold != 0)))
    return predictions.select(
        "doc_id", (fold == 0).alias("held_out"), *predictions.columns[1:]
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a copy of a benchmark item and locate the best match."""
    benchmark = read_corpus(spark, data_dir, "benchmark")
    return flag_contaminated(read_corpus(spark, data_dir), benchmark)


def lookup_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with its assigned shard."""
    return assign_shards(read_corpus(spark, data_dir))
