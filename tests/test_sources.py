"""Tests for CSV round trips, versioned outputs and incrementally updated tables."""

from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from plangap.sources.batches import BatchLog, KeyedTable
from plangap.sources.csv import export_csv, read_typed_csv, write_report_csv
from plangap.sources.versions import (
    get_batch_range,
    current_version,
    live_versions,
    new_version,
    published_versions,
    superseded_versions,
)
from plangap.sources.workspace import shared_folder, stage
from tests.compare import assert_same_rows, collect_rows
from tests.tables import money, read_csv_records

CSV_SCHEMA = "name string, amount decimal(18, 2)"


def test_csv_round_trip_preserves_arbitrary_text(spark, output_dir):
    # Synthetic text: every short sequence of the characters that CSV dialects treat specially.
    characters = 'a ",\n\r\\#\t\0\ufeff北'
    texts = [None, "", "NULL", "null", "\\N", "x" * 100_000]
    texts += [
        "".join(chars)
        for size in (1, 2, 3)
        for chars in product(characters, repeat=size)
    ]
    rows = [(text, index, text) for index, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "first string, number int, last string")
    assert_same_rows(export_csv(df, output_dir).collect(), rows)
    records = read_csv_records(output_dir)
    assert [record["last"] for record in records] == [text or "" for text in texts]


def test_csv_preserves_sort_order_across_part_files(spark, settings, output_dir):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    write_report_csv(
        spark.range(500).selectExpr("id * 7 % 500 AS n"), output_dir, order_by=["n"]
    )
    assert len(list(Path(output_dir).glob("*.csv"))) > 1
    assert [int(record["n"]) for record in read_csv_records(output_dir)] == list(
        range(500)
    )


# The malformed files are synthetic test data.
@pytest.mark.parametrize(
    "text",
    [
        "name,amount\nNorth,many\n",
        "name,amount\nNorth\n",
        "name,amount\nNorth,1,2\n",
        "name,amount\nNorth,\n",
        "amount,name\n1,2\n",
    ],
    ids=[
        "no number",
        "too few fields",
        "too many fields",
        "required field empty",
        "wrong header",
    ],
)
def test_reading_malformed_csv_raises(spark, tmp_path, text):
    (tmp_path / "broken.csv").write_text(text)
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_typed_csv(spark, str(tmp_path), CSV_SCHEMA, required=["amount"]).collect()


def test_reads_csv_with_crlf_line_endings(spark, tmp_path):
    (tmp_path / "sheet.csv").write_bytes(
        b'name,amount\r\n"Far North",1.5\r\nSouth,2\r\n'
    )
    df = read_typed_csv(spark, str(tmp_path), CSV_SCHEMA, line_end="\r\n")
    assert collect_rows(df) == [("Far North", money(1.5)), ("South", money(2))]


def test_only_published_version_becomes_current(
    spark, output_dir, stop_before_publishing
):
    def write_version() -> str:
        with new_version(spark, output_dir) as version_dir:
            spark.range(1).write.parquet(version_dir)
        return version_dir

    assert current_version(spark, output_dir) is None
    first_version = write_version()
    with stop_before_publishing():
        write_version()
    assert current_version(spark, output_dir) == first_version
    assert superseded_versions(spark, output_dir) == []
    third_version = write_version()
    assert list(published_versions(spark, output_dir)) == [third_version, first_version]
    replaced_version, unpublished_version = superseded_versions(spark, output_dir)
    assert replaced_version == first_version < unpublished_version < third_version


def test_applying_batch_is_idempotent(spark, output_dir):
    log = BatchLog(spark, output_dir, "id bigint")
    assert log.last_batch is None and log.read().collect() == []
    for batch_id in (0, 1, 1, 0):
        BatchLog(spark, output_dir, "id bigint").apply(spark.range(1), batch_id)
    assert_same_rows(
        BatchLog(spark, output_dir, "id bigint").read().collect(), [(0, 0), (0, 1)]
    )


@pytest.mark.parametrize(("fold_every", "n_folders"), [(2, 2), (3, 1), (16, 3)])
@pytest.mark.parametrize(
    ("newest_by", "expected"),
    [
        ([], [(1, 0, "late"), (2, 1, "late"), (3, 1, "c")]),
        (["version"], [(1, 2, "A"), (3, 1, "c")]),
    ],
    ids=["by arrival", "by version"],
)
def test_keyed_table_keeps_latest_row_per_key(
    spark, output_dir, fold_every, n_folders, newest_by, expected
):
    schema = "id int, version int, text string"

    def open_table() -> KeyedTable:
        return KeyedTable(
            spark, output_dir, schema, ["id"], "text IS NULL", newest_by, fold_every
        )

    batches = [
        [(1, 1, "a"), (2, 1, "b"), (3, 1, "c")],
        [(1, 2, "A"), (2, 2, None)],
        [(1, 0, "late"), (2, 1, "late")],
    ]
    for batch_id, rows in enumerate(batches):
        open_table().apply(spark.createDataFrame(rows, schema), batch_id)
    assert open_table().last_batch == 2
    assert_same_rows(open_table().read().collect(), expected)
    scanned_dirs = {Path(file).parent for file in open_table().read().inputFiles()}
    assert len(scanned_dirs) == n_folders
    superseded = {Path(path).name for path in superseded_versions(spark, output_dir)}
    all_versions = {path.name for path in Path(output_dir).iterdir()}
    assert all_versions - superseded == {path.name for path in scanned_dirs}


def test_compaction_preserves_deletes_and_recovers_from_interruption(
    spark, output_dir, stop_before_publishing
):
    schema = "id int, text string"
    changes = [
        (1, "a"),
        (2, "b"),
        (3, "c"),
        (2, None),
        (1, None),
        (4, "d"),
        (3, "C"),
        (2, "B"),
    ]

    def open_table() -> KeyedTable:
        return KeyedTable(
            spark, output_dir, schema, ["id"], "text IS NULL", fold_every=2
        )

    layouts = []
    for batch_id, change in enumerate(changes):
        batch_df = spark.createDataFrame([change], schema).coalesce(1)
        if batch_id == 3:
            with stop_before_publishing("batch-0-to-3"):
                open_table().apply(batch_df, batch_id)
        open_table().apply(batch_df, batch_id)
        expected = [row for row in dict(changes[: batch_id + 1]).items() if row[1]]
        assert_same_rows(open_table().read().collect(), expected)
        layouts.append(
            [len(get_batch_range(path)) for path in live_versions(spark, output_dir)]
        )
    assert layouts[5:] == [[2, 1, 1, 2], [2, 1, 1, 2, 1], [8]]


def test_compacted_log_preserves_rows_and_batch_ids(spark, output_dir):
    log = BatchLog(spark, output_dir, "id bigint", fold_every=2)
    for batch_id in (1, 2, 3):
        log.apply(spark.range(1), batch_id)
    assert len(live_versions(spark, output_dir)) == 1
    assert_same_rows(log.read().collect(), [(0, 1), (0, 2), (0, 3)])


def test_lookup_returns_current_rows_including_null_keys(spark, output_dir):
    schema = "id int, text string"
    table = KeyedTable(spark, output_dir, schema, ["id"], deleted_when="text IS NULL")
    keys_df = spark.createDataFrame([(None,), (1,), (1,), (2,), (9,)], "id int")
    assert table.look_up(keys_df).collect() == []
    table.apply(
        spark.createDataFrame([(None, "n"), (1, "a"), (2, "b"), (3, "c")], schema), 0
    )
    table.apply(spark.createDataFrame([(1, "A"), (2, None)], schema), 1)
    assert_same_rows(table.look_up(keys_df).collect(), [(None, "n"), (1, "A")])


def test_stage_writes_to_configured_shared_directory(spark):
    df = stage(spark.range(3))
    assert all(
        shared_folder(spark).removeprefix("file:") in file for file in df.inputFiles()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
