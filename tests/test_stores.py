"""Test table storage, exports and the metrics reported by the load jobs."""

import json
import random
import re
from pathlib import Path
from unittest import mock

import pytest

from pagestrata.plans import (
    documents,
    documents_sql,
    lines,
    links,
    links_sql,
    saved_models,
)
from pagestrata.sources import exports, files, link_lists, stores
from pagestrata.sources.stores import AppendTable, KeyedTable, KeyViolation
from pagestrata.streaming.collection import stream_upsert_documents
from pagestrata.workspace import (
    scratch_folder,
    write_scratch_table,
    create_local_dataframe,
)
from tests.support import (
    assert_same_rows,
    exported_files,
    exported_objects,
    exported_text,
    collect_records,
    report,
    stopping_at,
)

COLUMNS = {"key": "string", "value": "int"}


@pytest.fixture
def frame(spark):
    return lambda *rows: create_local_dataframe(
        spark, [dict(zip(COLUMNS, row)) for row in rows], COLUMNS
    )


@pytest.fixture
def table(spark, out, frame) -> KeyedTable:
    return KeyedTable(spark, out, COLUMNS, ["key"]).start_from(
        frame(("a", 1), ("b", 2))
    )


def test_upsert_replaces_entire_row(table, frame):
    table.put(frame(("b", 3), ("c", 4)))
    table.put(frame(("b", None)))
    assert sorted(table.read().collect()) == [("a", 1), ("b", None), ("c", 4)]
    assert table.lookup(frame(("b", 0), ("z", 0)), "value").collect() == [("b", None)]


@pytest.mark.parametrize("rows", [[("c", 1), ("c", 2)], [(None, 1)]])
def test_rejects_duplicate_or_null_keys_without_modifying_table(table, frame, rows):
    with pytest.raises(KeyViolation):
        table.put(frame(*rows))
    assert sorted(table.read().collect()) == [("a", 1), ("b", 2)]


def test_uncommitted_write_is_not_visible(table, frame):
    with stopping_at("_000002"):
        table.put(frame(("a", 9)))
    table.put(frame(("c", 3)))
    assert sorted(table.read().collect()) == [("a", 1), ("b", 2), ("c", 3)]


def test_existing_table_is_not_reinitialized(table, frame):
    assert table.start_from(frame(("z", 0))).read().count() == 2


def test_compaction_bounds_parts_read_after_many_upserts(table, frame, monkeypatch):
    monkeypatch.setattr(stores, "MAX_PARTS", 3)
    for value in range(7):
        table.put(frame(("b", value), (f"k{value}", value)))
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 4
    assert dict(table.read().collect()) == {
        "a": 1,
        "b": 6,
        **{f"k{n}": n for n in range(7)},
    }


@pytest.fixture
def bucketed(spark, out, frame, monkeypatch) -> KeyedTable:
    monkeypatch.setattr(stores, "BUCKET_ROWS", 500)
    df = frame(*((f"k{n}", n) for n in range(4_000)))
    return KeyedTable(spark, out, COLUMNS, ["key"]).start_from(df)


def test_small_batch_prunes_buckets_and_avoids_rewrites(bucketed, frame, monkeypatch):
    monkeypatch.setattr(stores, "MAX_PARTS", 3)
    base_files = set(bucketed.read().inputFiles())
    matched = bucketed.lookup(frame(("k7", 0)), "value")
    assert (matched.collect(), len(matched.inputFiles()), len(base_files)) == (
        [("k7", 7)],
        1,
        8,
    )
    for value in range(5):
        bucketed.put(frame(("k7", value)))
    assert base_files < set(bucketed.read().inputFiles())
    assert bucketed.lookup(frame(("k7", 0)), "value").collect() == [("k7", 4)]


def test_read_does_not_shuffle_unmodified_rows(spark, bucketed, frame, capsys):
    bucketed.put(frame(*((f"k{n}", -1) for n in range(100))))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = bucketed.read()
        values = sorted(row.value for row in df.collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert values == [-1] * 100 + list(range(100, 4_000))
    df.explain("formatted")
    stage_pattern = r"ShuffleQueryStage \(\d+\), Statistics\(.*rowCount=([\d.E+]+)"
    shuffle_row_counts = [
        float(n) for n in re.findall(stage_pattern, capsys.readouterr().out)
    ]
    assert 0 < max(shuffle_row_counts) < 200


def test_empty_batch_writes_no_files(table, frame, out):
    paths_before = set(Path(out).rglob("*"))
    assert table.put(frame()).collect() == []
    assert set(Path(out).rglob("*")) == paths_before


def test_latest_manifest_lookup_avoids_scanning_all_versions(spark, tmp_path):
    for version in range(1, 3_001):
        (tmp_path / f"_{version:06d}.json").write_text(json.dumps({"number": version}))
    manifests = files.Manifests(spark, str(tmp_path))
    with mock.patch.object(files, "exists", wraps=files.exists) as exists_spy:
        assert manifests.latest() == {"number": 3_000} and exists_spy.call_count < 60
        exists_spy.reset_mock()
        assert manifests.latest() == {"number": 3_000} and exists_spy.call_count == 1


def test_repeated_appends_are_compacted(spark, out, frame, monkeypatch):
    monkeypatch.setattr(stores, "MAX_PARTS", 2)
    table = AppendTable(spark, out, COLUMNS)
    for value in range(6):
        table.append(frame(("a", value)))
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 2
    assert sorted(row.value for row in table.read().collect()) == list(range(6))


def test_jobs_with_same_output_dir_share_link_and_feature_stores(spark, odd, out):
    appended = links.append_link_files(spark, odd.path, out).count() - len(
        odd.rows("link_store")
    )
    assert report(out, "link_append") == {"links_appended": appended}
    assert appended == len(odd.sql(links_sql.READ_LINK_FILES))
    corrected = documents.upsert_partial_lines(spark, odd.path, out)
    titles = dict(corrected.select("url_hash", "title").collect())
    stream_upsert_documents(spark, odd.path, out)
    titles |= {row["url_hash"]: row["title"] for row in odd.rows("scraped_features")}
    del titles[None]

    counts = documents.store_counts(spark, odd.path, out).select("store", "row_count")
    link_count = len(odd.rows("link_store")) + appended
    assert dict(counts.collect()) == {
        "raw_articles": link_count,
        "clean_features": len(titles),
    }
    exported = documents.export_feature_store(spark, odd.path, out)
    assert dict(exported.select("url_hash", "title").collect()) == titles


def test_scratch_folder_cleanup_preserves_other_scratch_tables(spark):
    retained_df = write_scratch_table(spark.range(3))
    with scratch_folder(spark) as scratch_dir:
        assert write_scratch_table(retained_df, scratch_dir).count() == 3
    assert not Path(scratch_dir).exists() and retained_df.count() == 3


def test_labelled_append_is_idempotent(spark, out, frame):
    table = AppendTable(spark, out, COLUMNS)
    appended_counts = [
        table.append(frame(("a", 1)), label) for label in ("x", "x", None, None)
    ]
    assert (appended_counts, table.read().count()) == ([1, 0, 1, 1], 3)


def test_document_upsert_is_idempotent(spark, odd, out):
    first = collect_records(
        documents.upsert_feature_documents(spark, odd.path, out).drop("action")
    )
    batches = odd.sql(documents_sql.UPSERT_BATCH_COUNTERS)
    metrics = ("saved", "updated", "errors")
    assert report(out, "upsert") == {
        name: sum(row[name] for row in batches) for name in metrics
    }
    assert_same_rows(
        documents.upsert_feature_documents(spark, odd.path, out).drop("action"), first
    )
    assert report(out, "upsert")["saved"] == 0


def test_insert_if_absent_is_idempotent(spark, odd, out):
    outcomes = documents.insert_absent_documents(spark, odd.path, out)
    saved = outcomes.filter("outcome = 'saved'").count()
    total = len(odd.rows("scraped_features"))
    assert report(out, "insert") == {"saved": saved, "errors": total - saved}
    documents.insert_absent_documents(spark, odd.path, out)
    assert report(out, "insert") == {"saved": 0, "errors": total}
    stored_count = stores.open_feature_store(spark, odd.path, out).read().count()
    assert stored_count == len(odd.rows("feature_store")) + saved


def test_partial_upsert_is_idempotent(spark, odd, out):
    documents.upsert_partial_lines(spark, odd.path, out)
    rerun_df = documents.upsert_partial_lines(spark, odd.path, out)
    assert_same_rows(rerun_df, odd.sql(documents_sql.UPSERT_PARTIAL_LINES))
    assert report(out, "corrections") == {"applied": 53, "errors": 32}


def test_special_characters_round_trip_through_csv_and_json(spark, out, frame):
    rng, alphabet = random.Random(1), "\"',\\#\n\r\t\0 aé😀\ufeff\x85\u2028"
    df = frame(
        *(("".join(rng.choices(alphabet, k=1 + n % 6)), n) for n in range(5_000))
    )
    exports.write_csv(df, f"{out}/csv")
    exports.write_json_lines(df, f"{out}/json")
    assert_same_rows(
        exports.read_csv(spark, f"{out}/csv", COLUMNS), collect_records(df)
    )
    assert_same_rows(
        exports.read_json_lines(spark, f"{out}/json", COLUMNS), collect_records(df)
    )


def test_document_export_preserves_nulls_and_unicode(spark, odd, out):
    for _ in range(2):
        documents.export_feature_store(spark, odd.path, out)
    exported = exported_objects(f"{out}/features")
    stored_count = len(odd.rows("feature_store"))
    assert (
        len(exported) == report(out, "feature_export")["rows_exported"] == stored_count
    )
    assert spark.read.json(f"{out}/features/current").count() == stored_count
    assert {len(record) for record in exported} == {12}
    assert "Ünï 日本 😀" in exported_text(f"{out}/features")


def test_csv_export_escapes_quotes_by_doubling(spark, odd, out):
    row_count = saved_models.export_cluster_results(spark, odd.path, out).count()
    text = exported_text(f"{out}/model_results")
    assert text.startswith(
        "url,title,cluster,page_length_chars,num_sections,num_references,"
    )
    assert '" a, ""quoted"" \\ title "' in text
    assert report(out, "result_export") == {"rows_written": row_count}


def test_link_lists_are_indented_json(spark, odd, out):
    loads = collect_records(
        links.export_link_lists(spark, odd.path, out).orderBy("load_id")
    )
    expected = [
        json.dumps(load["links"], indent=2, ensure_ascii=False) + "\n" for load in loads
    ]
    assert [
        file.read_text() for file in exported_files(f"{out}/load_lists")
    ] == expected


def test_exported_link_lists_can_be_read_as_link_files(spark, odd, out):
    links.export_link_lists(spark, odd.path, out)
    parsed = link_lists.parse_link_files(
        link_lists.load_link_files(spark, f"{out}/load_lists")
    )
    result = link_lists.file_links(parsed).select("title", "url")
    assert_same_rows(result, odd.sql("SELECT title, url FROM link_store"))


def test_large_load_with_sparse_ids_is_written_as_single_json_array(spark, out):
    load_df = spark.range(200_001).selectExpr(
        "7 load_id", "-50 * id link_id", "string(id) url"
    )
    link_lists.write_link_files(
        load_df.selectExpr("*", "url title"), out, "load_id", "link_id"
    )
    [file] = exported_files(out)
    urls = [int(link["url"]) for link in json.loads(file.read_text())]
    assert urls == list(range(200_000, -1, -1))


def test_unreadable_link_files_are_quarantined(spark, odd, out):
    links.read_link_files(spark, odd.path, out)
    lines.load_feature_lines(spark, odd.path, out)
    exported = exported_objects(f"{out}/unreadable_files")
    quarantined = {row["file_id"]: row["json_text"] for row in exported}
    texts = [file["json_text"] for file in odd.rows("link_files")]
    assert quarantined == {file_id: texts[file_id] for file_id in (3, 4, 5, 6, 8, 9)}


def test_malformed_lines_are_quarantined(spark, odd, out):
    lines.load_feature_lines(spark, odd.path, out)
    quarantined_ids = sorted(
        line["line_id"] for line in exported_objects(f"{out}/broken_lines")
    )
    assert quarantined_ids == [3, 4, 5, 7, 8, 9, 10, 11, 12, 13]
    assert report(out, "load") == {"documents_loaded": 72, "invalid_lines": 10}


def test_cleaning_reports_row_counts(spark, odd, out):
    cleaned_count = lines.clean_feature_lines(spark, odd.path, out).count()
    counts = {
        "lines": 85,
        "rows_before_cleaning": 72,
        "rows_after_cleaning": cleaned_count,
    }
    assert report(out, "cleaning") == counts
