"""Tests for sensor file parsing and file tree I/O. The corrupt files are synthetic."""

import tracemalloc
from io import BytesIO
from itertools import zip_longest
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hazecast.sources import csv_text, file_tree, gzip_csv
from hazecast.sources.file_tree import FileTree
from tests import brute_force
from tests.compare import assert_same_rows, snapshot_files
from tests.made_up import frame, packed, make_sensor_file

HEADER_STRATEGY = st.sampled_from(["a,b,c\n", 'c,"a",a\r\n', ""])
TEXT_STRATEGY = st.text(alphabet='aé ,,""\n\n\r\0\\', max_size=16)
FILES_SCHEMA = "file_path string, content binary"


@settings(max_examples=2000, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(HEADER_STRATEGY, TEXT_STRATEGY), min_size=1, max_size=3),
    st.booleans(),
)
def test_batch_parser_matches_reference(csv_files, use_small_blocks):
    contents = [packed(header + body) for header, body in csv_files]
    with patch.object(csv_text, "_BLOCK_BYTES", 3 if use_small_blocks else 1 << 20):
        batch = gzip_csv._CsvFileBatch(
            list(map(gzip_csv._decompress_small_file, contents))
        )
    for content, status, records in zip(
        contents, batch.verdicts[0], batch.parts("abc")[2], strict=True
    ):
        expected_status, header, expected_records = brute_force.read_file(content)
        expected_dicts = [
            dict(reversed(list(zip_longest(header, record))))
            for record in expected_records
        ]
        assert status.as_py() == expected_status
        assert records.as_py() == [
            {name: fields.get(name) for name in "abc"} for fields in expected_dicts
        ]


@settings(max_examples=1000, deadline=None, database=None, derandomize=True)
@given(HEADER_STRATEGY, st.lists(TEXT_STRATEGY, max_size=3), st.integers(1, 9))
def test_streaming_parser_matches_reference(header_line, fragments, chunk_bytes):
    content = packed(header_line + "".join(fragments))
    with patch.object(gzip_csv, "_TEXT_AT_ONCE", chunk_bytes):
        *chunks, file_summary = gzip_csv._stream_large_file(BytesIO(content), "abc")
    expected_status, header, expected_records = brute_force.read_file(content)
    assert file_summary["status"] == expected_status
    if expected_status == "ok":
        expected_dicts = [
            dict(reversed(list(zip_longest(header, record))))
            for record in expected_records
        ]
        records = [record for chunk in chunks for record in chunk["records"].as_py()]
        assert records == [
            {name: fields.get(name) for name in "abc"} for fields in expected_dicts
        ]
        assert (file_summary["header"], file_summary["n_records"]) == (
            header,
            len(expected_records),
        )


def test_streaming_memory_does_not_grow_with_file_size(monkeypatch):
    def measure_peak_memory(n_records):
        content = BytesIO(packed("remark,value\n" + '"two\nlines",1\n' * n_records))
        tracemalloc.start()
        assert (
            sum(
                len(chunk.get("records", ()))
                for chunk in gzip_csv._stream_large_file(content, ["value"])
            )
            == n_records
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        return peak_bytes

    monkeypatch.setattr(gzip_csv, "_TEXT_AT_ONCE", 1 << 16)
    assert 1.2 * measure_peak_memory(20_000) > measure_peak_memory(1_000_000)


def test_well_formed_files_bypass_csv_module(monkeypatch):
    monkeypatch.setattr(csv_text, "csv", None)
    assert (
        gzip_csv._decompress_small_file(packed('a,"b"\r\n"x,""y""\n",é\n\n""'))[0]
        == "ok"
    )


def test_inspect_files_reports_validation_results(spark):
    valid_content = make_sensor_file([1, 2])
    cases = {
        "good": (valid_content, "ok", 2, 0, []),
        "two members": (valid_content + packed("x,pm25,3\n"), "ok", 3, 0, []),
        "short": (
            packed("\nvalue,Datetime\n\n1\n"),
            "ok",
            1,
            1,
            ["datetime", "parameter"],
        ),
        "long field": (
            packed("value\n" + "9" * 200_000),
            "ok",
            1,
            0,
            ["datetime", "parameter"],
        ),
    }
    bad_gzip = [
        b"",
        b"value\n1\n",
        valid_content[:-1],
        valid_content + b"junk",
        valid_content[:-8] + bytes(8),
        packed("a\n1,2\n" * 9999)[:-4],
    ]
    bad_csv = [
        packed(text)
        for text in ("", "\n\r\n", b"value\n\xff\n", 'a\n"open\n', "a\n1,2\n")
    ]
    for status, contents in (("bad_gzip", bad_gzip), ("bad_csv", bad_csv)):
        cases |= {
            f"{status} {i}": (content, status, None, None, None)
            for i, content in enumerate(contents)
        }

    validation_df = gzip_csv.inspect_files(
        frame(spark, FILES_SCHEMA, [(name, case[0]) for name, case in cases.items()])
    )
    actual_df = validation_df.selectExpr(
        "file_path",
        "status",
        "n_records",
        "n_short",
        "missing_columns",
        "reason IS NULL",
    )
    assert_same_rows(
        actual_df, [(name, *case[1:], case[1] == "ok") for name, case in cases.items()]
    )


@pytest.mark.parametrize("n", [10_000, 25_001])
def test_large_file_is_fully_parsed_or_rejected(spark, n):
    content = make_sensor_file(range(n))
    parsed = gzip_csv.parse_files(
        frame(spark, FILES_SCHEMA, [("whole", content), ("cut", content[:-3])])
    )
    assert_same_rows(
        parsed.files.select("file_path", "n_records"), [("whole", n), ("cut", None)]
    )
    assert sorted(row.value for row in parsed.records.collect()) == list(range(n))


def test_streamed_records_are_discarded_when_file_tail_is_corrupt(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(gzip_csv, "_TEXT_AT_ONCE", 10_000)
    content = make_sensor_file(range(2_000))
    wide_row = packed("1,2,3,4\n")
    files = {
        "small": make_sensor_file([5]),
        "whole": content,
        "cut": content[:-3],
        "wide": content + wide_row,
    }
    files = frame(
        spark,
        FILES_SCHEMA,
        (
            files | {"wide and cut": (content + wide_row + content)[:-3], "empty": b""}
        ).items(),
    )
    expected_statuses = [
        ("small", "ok", 1),
        ("whole", "ok", 2_000),
        ("wide", "bad_csv", None),
    ]
    expected_statuses += [
        (name, "bad_gzip", None) for name in ("cut", "wide and cut", "empty")
    ]
    assert_same_rows(
        gzip_csv.inspect_files(files).select("file_path", "status", "n_records"),
        expected_statuses,
    )

    monkeypatch.setattr(file_tree, "_ROW_BYTES", 1_000)
    tree = FileTree(spark, str(tmp_path / "tree")).unpack(files)
    tree_files_df = tree.read_small(tree.list())
    assert_same_rows(
        tree_files_df.filter("content IS NOT NULL").select("file_path"),
        [("small",), ("empty",)],
    )
    expected_records = [
        ("small", 5.0),
        *(("whole", float(value)) for value in range(2_000)),
    ]
    for parsed in (
        gzip_csv.parse_files(files.coalesce(1)),
        gzip_csv.parse_files(tree_files_df, opener=tree.opener),
    ):
        assert_same_rows(
            parsed.files.select("file_path", "status", "n_records"), expected_statuses
        )
        assert_same_rows(parsed.records.select("file_path", "value"), expected_records)


def test_parse_files_keeps_requested_columns(spark):
    files_df = frame(
        spark,
        FILES_SCHEMA,
        [("a", packed("lat,value,o'clock\n1.5,2,x\n")), ("b", packed("value\n3\n"))],
    )
    records_df = gzip_csv.parse_files(files_df, ["lat", "o'clock"]).records
    assert_same_rows(records_df, [("a", "1.5", "x", 2.0), ("b", None, None, 3.0)])


def test_file_tree_round_trips_paths_and_content(spark, tmp_path):
    paths = ["top", "_a/.b", "L'Été 50%/x: [1]*/2024/a.gz", "a/b/c/d/e/f"]
    files = {path: path.encode() for path in paths} | {"a/empty": b""}
    root = tmp_path / "Größe 100%"
    tree = FileTree(spark, str(root)).unpack(frame(spark, FILES_SCHEMA, files.items()))
    assert snapshot_files(root) == files
    assert_same_rows(
        tree.read(tree.list()).drop("modified_at"),
        [(path, len(content), content) for path, content in files.items()],
    )
    filtered_listing_df = tree.list(
        frame(spark, "folder string", [("a",), ("a",), ("absent",)]), fan_out=1
    )
    assert_same_rows(
        filtered_listing_df.select("file_path"), [("a/empty",), ("a/b/c/d/e/f",)]
    )


def test_unsafe_paths_round_trip_and_stay_under_root(spark, tmp_path):
    unsafe_paths = [
        "../outside",
        "/abs",
        "marker/",
        "a//b",
        "a/./b",
        "a",
        "a/%=",
        "a/%-/b",
        "a/.%-",
        "",
    ]
    files = [(path, path.encode()) for path in unsafe_paths]
    tree = FileTree(spark, str(tmp_path / "tree")).unpack(
        frame(spark, FILES_SCHEMA, files)
    )
    assert_same_rows(tree.read(tree.list()).select("file_path", "content"), files)
    assert all(path.startswith("tree/") for path in snapshot_files(tmp_path))


def test_each_writer_process_uses_separate_staging_directory(spark, tmp_path):
    tree = FileTree(spark, str(tmp_path / "tree"))
    for pid in (1, 2):
        with patch("os.getpid", return_value=pid):
            assert list(
                file_tree._write_entry(
                    tree.filesystem, tree.root, f"a/{pid}", b"x", None, False
                )
            ) == [(None,)]
    assert sorted(path.name for path in (tmp_path / "tree.partial").iterdir()) == [
        "1",
        "2",
    ]
    assert snapshot_files(tmp_path) == {"tree/a/1": b"x", "tree/a/2": b"x"}


def test_unpack_creates_new_tree_atomically_and_appends_to_existing_tree(
    spark, tmp_path
):
    tree = FileTree(spark, str(tmp_path / "tree"))
    with pytest.raises(OSError, match="cannot write"):
        tree.unpack(frame(spark, FILES_SCHEMA, [("a/b", b"1"), ("n" * 300, b"2")]))
    assert not list(tmp_path.iterdir())
    tree.unpack(frame(spark, FILES_SCHEMA, [("a/b", b"1")]))
    assert [path.name for path in tmp_path.iterdir()] == ["tree"]
    tree.unpack(frame(spark, FILES_SCHEMA, [("a/c", b"3")]))
    assert snapshot_files(tmp_path) == {"tree/a/b": b"1", "tree/a/c": b"3"}
