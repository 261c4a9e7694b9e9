"""Test downloading and loading against pure-Python reference implementations. The corrupt files are synthetic."""

from collections import defaultdict

import pytest
from hazecast.plans import ingest
from hazecast.queries import archive as queries
from hazecast.queries import streams
from hazecast.sources.store import Table
from tests import brute_force
from tests.brute_force import consolidate, parse_path, read_file
from tests.compare import assert_same_rows, fetch_sql_rows
from tests.made_up import make_archive_rows, make_archive_key, write_tables

PARAMETER, VALUE = 6, 9


def read_landed_files(tables_dir):
    return dict(
        fetch_sql_rows(tables_dir, "SELECT file_path, content FROM landed_files")
    )


def expected_download_contents(tables_dir):
    return {
        path: content
        for path, (_, content) in brute_force.expected_downloads(tables_dir).items()
    }


@pytest.fixture(params=["odd_folder", "sample_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_file_validation_and_header_layouts_match_reference(spark, folder, tmp_path):
    expected_results = []
    files_by_header = defaultdict(list)
    for object_key, _, modified_at, content in fetch_sql_rows(
        folder, "FROM archive_objects"
    ):
        status, header, records = read_file(content)
        missing_columns = [
            column
            for column in ("datetime", "parameter", "value")
            if column not in header
        ]
        file_stats = (
            len(records),
            sum(len(record) < len(header) for record in records),
            missing_columns,
        )
        expected_results.append(
            (object_key, status, *(file_stats if status == "ok" else [None] * 3))
        )
        if status == "ok":
            files_by_header[",".join(header)].append((modified_at, len(records)))

    assert_same_rows(
        queries.archive_file_validation(spark, folder, str(tmp_path)), expected_results
    )
    quarantined_df = (
        ingest.get_object_quarantine_table(spark, str(tmp_path))
        .read()
        .filter("reason != ''")
        .drop("reason")
    )
    assert_same_rows(
        quarantined_df, [result[:2] for result in expected_results if result[1] != "ok"]
    )
    assert_same_rows(
        queries.header_layouts(spark, folder),
        [
            (layout, len(files), sum(n for _, n in files), min(files)[0], max(files)[0])
            for layout, files in files_by_header.items()
        ],
    )


def test_consolidation_matches_reference_and_quarantines_unreadable_files(
    spark, folder, tmp_path
):
    landed_files = read_landed_files(folder)
    assert_same_rows(
        queries.consolidate_readings(spark, folder, str(tmp_path)),
        consolidate(landed_files),
    )
    unreadable_paths = [
        (path,)
        for path in landed_files
        if parse_path(path) and read_file(landed_files[path])[0] != "ok"
    ]
    assert_same_rows(
        ingest.ReadingsStore(spark, str(tmp_path))
        .quarantine.read()
        .select("file_path"),
        unreadable_paths,
    )


def test_scan_readings_filters_by_city(spark, odd_folder, tmp_path):
    queries.unpack_landed_files(spark, odd_folder, str(tmp_path))
    records_df = ingest.scan_readings(
        spark, f"{tmp_path}/landing", str(tmp_path), [".St. L'Été", "Absent"]
    ).records
    assert_same_rows(
        records_df.select("city", "value"), [(".St. L'Été", 1.0), (".St. L'Été", 2.0)]
    )


def test_archive_load_matches_reference(spark, odd_folder):
    files_by_sensor_year = defaultdict(dict)
    expected = []
    for path, content in expected_download_contents(odd_folder).items():
        files_by_sensor_year[parse_path(path)[:3]][path] = content
    for sensor_year, files in files_by_sensor_year.items():
        rows, n_invalid_files = consolidate(files), sum(
            read_file(content)[0] != "ok" for content in files.values()
        )
        values = [row[VALUE] for row in rows if row[VALUE] is not None]
        counts = (
            len(files),
            n_invalid_files,
            len(rows),
            sum(row[PARAMETER] == "pm25" for row in rows),
            len(values),
        )
        expected.append(
            (
                *sensor_year,
                *counts,
                min(values, default=None),
                max(values, default=None),
            )
        )
    assert_same_rows(queries.archive_to_readings_table(spark, odd_folder), expected)


def test_streaming_ingest_matches_batch_download(spark, odd_folder):
    expected = []
    for path, (object_key, content) in brute_force.expected_downloads(
        odd_folder
    ).items():
        rows = consolidate({path: content})
        n_pm25 = sum(row[PARAMETER] == "pm25" for row in rows)
        expected.append(
            (*parse_path(path), object_key, read_file(content)[0], len(rows), n_pm25)
        )
    assert_same_rows(streams.stream_file_ingest(spark, odd_folder), expected)
