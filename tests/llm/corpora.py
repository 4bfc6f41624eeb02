"""Small synthetic corpora and shared test helpers."""

import os
import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagestrata.llm.corpus import TABLES
from pagestrata.workspace import create_local_dataframe

SYLLABLES = {
    "north": "th an er in on st ing ed wh ly nd ble".split(),
    "south": "ci ón os as ad que ña ez mi ra ll í".split(),
    "east": "ко ст ра но ли ше ду ми ва по ть ж".split(),
}
# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "kept score shard slot owner cell weight tokens probability selected document verdict rules "
    "spans hits name word bits count digest payload first row topic n_tokens text_hash p m v draw"
).split()


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int, language: str = "north") -> str:
    """Generate deterministic synthetic text with ``num_words`` words."""
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with unique tokens."""
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "12 34 !?",
    "no\xa0break space \x1c\x85 \x00 ΟΔΟΣ İ é 😀 漢字",
    "la " * 400,
    "tick tock " * 200,
    "x" * 30_000,
    "same line\nsame line\n\n \n \nsame line \nsame line",
    generate_text(1, 60_000),
]


def documents(
    spark: SparkSession, rows: Iterable[dict | str | None], num_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame; non-dict rows are treated as text, with their index as doc_id."""
    records = [
        r if isinstance(r, dict) else {"doc_id": i, "text": r}
        for i, r in enumerate(rows)
    ]
    return create_local_dataframe(spark, records, TABLES["documents"]).repartition(
        num_partitions
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns({name: F.lit(f"my {name}") for name in CLASHING_COLUMNS})


def collect_by_doc_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by doc_id, asserting that doc_id is unique."""
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def sample_folder(name: str = "sf0.01") -> str:
    """Return the path to a sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"], name))


def sample_rows(table: str = "documents", name: str = "sf0.01") -> list[dict]:
    """Read a sample table without Spark."""
    return pq.read_table(f"{sample_folder(name)}/{table}.parquet").to_pylist()
