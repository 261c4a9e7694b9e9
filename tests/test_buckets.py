"""Tests that tables with many partitions are bucketed into a few directories without changing their rows."""

import pytest

from hazecast.folders import Folder
from hazecast.sources.store import MOST_FOLDERS, Table
from hazecast.sources.tensor_store import TensorStore
from tests.compare import assert_same_rows, configured, snapshot_files
from tests.made_up import frame, tensors

SCHEMA = "city string, n int, note string"
MANY_CITY_ROWS = [(f"City {i}", i % 3, "old") for i in range(300)]


@pytest.fixture
def rows(spark):
    return lambda *values: frame(spark, SCHEMA, values)


@pytest.fixture
def table(spark, rows, tmp_path):
    (table := Table(Folder(spark, str(tmp_path)), SCHEMA)).replace(
        rows(*MANY_CITY_ROWS)
    )
    return table


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_partitions_share_buckets_and_are_overwritten_independently(
    spark, rows, tmp_path, file_format
):
    table = Table(
        Folder(spark, str(tmp_path)),
        SCHEMA,
        ["city", "half"],
        {"half": "n DIV 2"},
        file_format,
    )
    table.replace(
        rows(
            *MANY_CITY_ROWS,
            (None, 0, "old"),
            (" a=b/% ", 0, "old"),
            (" a=b/% ", 2, "kept"),
        )
    )
    assert len(list(tmp_path.glob("*=*"))) == 16
    new_rows = [
        (None, 1, "new"),
        (" a=b/% ", 1, "new"),
        ("007", 0, None),
        ("007", 0, None),
    ]
    table.replace(rows(*new_rows), scope=rows(*MANY_CITY_ROWS[:290]))
    assert_same_rows(
        table.read(), [*MANY_CITY_ROWS[290:], *new_rows, (" a=b/% ", 2, "kept")]
    )
    assert_same_rows(table.read(rows(*new_rows, *MANY_CITY_ROWS[:280])), new_rows)
    assert spark.read.load(str(tmp_path), file_format, header=True).count() == 15


def test_single_city_read_and_upsert_touch_only_its_bucket(table, rows, tmp_path):
    files_before = snapshot_files(tmp_path)
    table.upsert(rows(("City 7", 9, "added")), ["city", "n"])
    (bucket,) = {
        path.split("/")[0]
        for path in files_before.keys() ^ snapshot_files(tmp_path).keys()
    }
    # Corrupt the other buckets to verify that the read prunes them.
    for file in tmp_path.glob("*/*.parquet"):
        if file.parent.name != bucket:
            file.write_bytes(b"damaged")
    assert_same_rows(
        table.read(rows(MANY_CITY_ROWS[7])), [MANY_CITY_ROWS[7], ("City 7", 9, "added")]
    )
    assert table.read(rows()).collect() == []


def test_new_partitions_leave_existing_files_unchanged_and_are_not_duplicated(
    table, rows, tmp_path
):
    files_before = snapshot_files(tmp_path)
    table.replace(rows(("New", 1, "first")))
    assert files_before.items() <= snapshot_files(tmp_path).items()
    table.replace(rows(("New", 2, "second")))
    assert_same_rows(table.read(), [*MANY_CITY_ROWS, ("New", 2, "second")])


def test_recovery_from_interrupted_upsert_preserves_other_partitions_in_bucket(
    table, rows, monkeypatch
):
    def clear_bucket_and_interrupt(self, content, arranged=False):
        self._empty(self._partitions(content).first())
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "_publish", clear_bucket_and_interrupt)
        table.upsert(rows(("City 7", 9, "added")), ["city", "n"])
    table.recover()
    assert_same_rows(table.read(), [*MANY_CITY_ROWS, ("City 7", 9, "added")])


def test_existing_table_keeps_its_partition_layout(spark, rows, tmp_path):
    table = Table(Folder(spark, str(tmp_path)), SCHEMA)
    table.replace(rows(MANY_CITY_ROWS[0]))
    with configured(spark, {MOST_FOLDERS: "1"}):
        table.replace(rows(*MANY_CITY_ROWS[1:4]))
    assert len(list(tmp_path.glob("city=*"))) == 4
    assert_same_rows(table.read(), MANY_CITY_ROWS[:4])


def test_upsert_scans_table_once(table, rows, monkeypatch):
    scan_calls, original_scan = [], Table._scan
    monkeypatch.setattr(
        Table,
        "_scan",
        lambda self, scope: scan_calls.append(self) or original_scan(self, scope),
    )
    table.upsert(
        rows(("City 7", 9, "new"), ("New", 0, "new")),
        ["city"],
        scope=rows(*MANY_CITY_ROWS[7:9]),
    )
    assert len(scan_calls) == 1
    assert_same_rows(
        table.read(),
        [
            *MANY_CITY_ROWS[:7],
            *MANY_CITY_ROWS[9:],
            ("City 7", 9, "new"),
            ("New", 0, "new"),
        ],
    )


def test_tensors_are_readable_after_interrupted_bucket_overwrite(
    spark, tmp_path, monkeypatch
):
    def clear_bucket_and_interrupt(self, content, arranged=False):
        self._empty(self._partitions(content).first())
        raise KeyboardInterrupt

    store = TensorStore(Folder(spark, str(tmp_path)))
    with configured(spark, {MOST_FOLDERS: "0"}):
        references_df = store.put(
            frame(spark, "saved_weights", tensors(1, 2, 1))
        ).selectExpr("inline(tensors)")
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "_publish", clear_bucket_and_interrupt)
        store.packs.replace(store.packs.read())
    assert store.get(references_df).count() == 6


def test_appending_to_existing_partitions_rewrites_no_files_and_is_idempotent(
    table, rows, tmp_path
):
    files_before = snapshot_files(tmp_path)
    new_rows = [(city, 7, "new") for city, _, _ in MANY_CITY_ROWS]
    table.extend(rows(*new_rows[:100]), ["city", "n"], rows(*new_rows))
    assert files_before.items() < snapshot_files(tmp_path).items()
    table.extend(rows(*new_rows), ["city", "n"], rows(*new_rows))
    assert_same_rows(table.read(), MANY_CITY_ROWS + new_rows)
