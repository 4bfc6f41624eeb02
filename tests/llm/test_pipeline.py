"""End-to-end pipeline tests on a corpus with injected bad records."""

import json
from pathlib import Path

import pytest

import corpus_pipeline
from pagestrata.llm.corpus import TABLES
from pagestrata.llm.stages import BATCH_BYTES, BATCH_SETTING, limit_batches
from pagestrata.workspace import write_scratch_table, create_local_dataframe
from tests.llm.corpora import (
    documents,
    replace_words,
    generate_text,
    with_clashing_columns,
)

BENCHMARK_ITEM = generate_text(5_000, 40)
CLEAN_DOCUMENTS = [
    {"doc_id": i, "text": generate_text(i, 200, lang), "lang": lang, "source": source}
    for i, (lang, source) in enumerate(
        [("north", "web"), ("south", "web"), ("north", None)] * 40
    )
]
INJECTED_DOCUMENTS = [
    {"doc_id": 200, "text": None},
    {"doc_id": 201, "text": generate_text(1, 200, "east")},
    {**CLEAN_DOCUMENTS[0], "doc_id": 202},
    {
        **CLEAN_DOCUMENTS[1],
        "doc_id": 203,
        "text": replace_words(CLEAN_DOCUMENTS[1]["text"], 1, 2),
    },
    {
        **CLEAN_DOCUMENTS[0],
        "doc_id": 204,
        "text": f"{generate_text(6_000, 20_000)} {replace_words(BENCHMARK_ITEM, 1, 4)}",
    },
]


def write_tables(spark, folder, rows):
    with_clashing_columns(documents(spark, rows)).write.parquet(
        f"{folder}/documents.parquet"
    )
    benchmark_df = create_local_dataframe(
        spark, [{"item_id": 1, "text": BENCHMARK_ITEM}], TABLES["benchmark"]
    )
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_drops_expected_rows_and_preserves_columns(spark, out):
    write_tables(
        spark,
        out,
        [
            *CLEAN_DOCUMENTS,
            CLEAN_DOCUMENTS[2],
            *INJECTED_DOCUMENTS,
            {"text": generate_text(7_000, 99)},
        ],
    )
    docs = spark.read.parquet(f"{out}/documents.parquet")
    columns, ids_by_stage = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = write_scratch_table(stage(spark, docs, out))
        assert docs.columns == columns
        ids_by_stage[name] = sorted(
            -1 if row.doc_id is None else row.doc_id for row in docs.collect()
        )
    clean_ids = list(range(-1, len(CLEAN_DOCUMENTS)))
    assert ids_by_stage["language_id"] == sorted([*clean_ids, 2, 202, 203, 204])
    assert ids_by_stage["near_dedup"] == [*clean_ids, 204]
    assert ids_by_stage["decontamination"] == clean_ids
    assert len(ids_by_stage["mixing"]) == pytest.approx(0.6 * len(clean_ids), rel=0.25)
    assert ids_by_stage["sharding"] == ids_by_stage["mixing"]
    assert {row.selected for row in docs.collect()} == {"my selected"}


def test_pipeline_handles_empty_corpus(spark, out):
    write_tables(spark, out, [])
    assert corpus_pipeline.run(spark, out).collect() == []


def test_resumes_after_failure_and_rebuilds_when_input_changes(
    spark, tmp_path, monkeypatch
):
    data_dir = str(tmp_path / "data")
    out_dir = str(tmp_path / "out")
    calls = []

    def filter_web_docs(spark, docs, sf_dir):
        calls.append("web")
        return docs.filter("source = 'web'")

    def shard_with_transient_failure(spark, docs, sf_dir):
        calls.append("sharding")
        sharded_df = corpus_pipeline.place_in_shards(spark, docs, sf_dir)
        return (
            sharded_df.filter("raise_error('stopped') IS NULL")
            if len(calls) == 2
            else sharded_df
        )

    def run_pipeline():
        corpus_pipeline.main(["--data", data_dir, "--out", out_dir])
        row_counts = json.loads(Path(out_dir, "shards.json").read_text())["rows"]
        assert (
            spark.read.parquet(f"{out_dir}/shards/current").count()
            == row_counts["sharding"]
        )
        return row_counts

    stages = [("web", filter_web_docs), ("sharding", shard_with_transient_failure)]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    write_tables(spark, data_dir, CLEAN_DOCUMENTS[:6])
    with pytest.raises(Exception, match="stopped"):
        run_pipeline()
    assert run_pipeline() == {"documents": 6, "web": 4, "sharding": 4}
    assert calls == ["web", "sharding", "sharding"]

    new_docs = with_clashing_columns(documents(spark, CLEAN_DOCUMENTS[6:9]))
    new_docs.write.parquet(f"{data_dir}/documents.parquet", mode="append")
    assert run_pipeline() == {"documents": 9, "web": 6, "sharding": 6}


def test_limits_batch_size_unless_already_configured(spark):
    default_session = spark.newSession()
    tuned_session = spark.newSession()
    tuned_session.conf.set(BATCH_SETTING, 5_000)
    for session, expected in ((default_session, BATCH_BYTES), (tuned_session, 5_000)):
        limit_batches(session)
        assert session.conf.get(BATCH_SETTING) == str(expected)
