"""Synthetic test data. All locations, readings, runs and corrupt files here are fictional."""

from __future__ import annotations

import gzip
import math
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from hazecast.sources.tables import SCHEMAS

NAN, INF = math.nan, math.inf
HOUR = timedelta(hours=1)
# Daylight saving time starts nine days later in the test session's time zone.
START = datetime(2024, 3, 1)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<int>": pa.list_(pa.int32()),
    "array<float>": pa.list_(pa.float32()),
}


def _make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    columns = [column.split() for column in SCHEMAS.get(schema, schema).split(",")]
    arrow_schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def frame(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``rows``. ``schema`` is an input table name or a DDL schema string."""
    return spark.createDataFrame(
        _make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    folder.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(_make_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def make_reading(city, time, value, parameter="pm25", sensor=1, arrived=None) -> tuple:
    time_str = time.isoformat() if isinstance(time, datetime) else time
    default_arrival = (
        time.replace(tzinfo=None) if isinstance(time, datetime) else START
    ) + 5 * HOUR
    return (
        city,
        sensor,
        default_arrival.year,
        None,
        time_str,
        parameter,
        None,
        value,
        arrived or default_arrival,
    )


def make_regular_readings(
    city, values, start=START, step=HOUR, **kwargs
) -> list[tuple]:
    return [
        make_reading(city, start + index * step, value, **kwargs)
        for index, value in enumerate(values)
    ]


def generate_daily_cycle(n: int, phase: float = 0.0) -> list[float]:
    """Return ``n`` hourly values of a daily sine wave with light noise, a pattern that a network can learn."""
    noise = np.random.default_rng(n).normal(0, 1, n)
    return [
        round(30 + 20 * math.sin(2 * math.pi * hour / 24 + phase) + noise[hour], 2)
        for hour in range(n)
    ]


def _make_edge_case_readings() -> list[tuple]:
    late_arrival = datetime(2025, 12, 25)
    india_tz = timezone(timedelta(hours=5, minutes=30))
    bad_values = {
        0: None,
        1: -999.0,
        7: NAN,
        8: INF,
        9: -1.0,
        350: -0.5,
        351: -9999.0,
        398: None,
        399: NAN,
    }
    rows = make_regular_readings(
        "Gappy",
        [
            bad_values.get(index, value)
            for index, value in enumerate(generate_daily_cycle(400))
        ],
    )
    del rows[360:365], rows[100:130]
    rows += (
        make_regular_readings(
            "Gappy",
            generate_daily_cycle(60),
            datetime(2024, 3, 2, 5, 30, tzinfo=india_tz),
            sensor=2,
        )
        * 2
    )
    rows += [
        make_reading("Gappy", START + 5.5 * HOUR, 1000.0),
        make_reading("Gappy", START + 110 * HOUR, 7.0, arrived=late_arrival),
    ]
    rows += [
        make_reading("Gappy", time_str, 5.0)
        for time_str in (
            None,
            "",
            "junk",
            "2024-02-30T00:00:00",
            " 2024-03-01T03:00:00",
        )
    ]
    rows += [
        make_reading("Gappy", START, 99.0, parameter)
        for parameter in ("PM25", "pm25 ", "", None)
    ]
    rows += make_regular_readings(
        "Gappy",
        [-5.0, -999.0, 3.0, NAN, 8.0],
        START + 20 * HOUR,
        9 * HOUR,
        parameter="temperature",
    )
    rows += make_regular_readings(
        "Gappy", generate_daily_cycle(300), parameter="pm10"
    ) + make_regular_readings("Gappy", [-1.0, 4.0], step=HOUR / 2, parameter="o3")

    rows += make_regular_readings(
        "St. L'Été", generate_daily_cycle(720, 1), sensor=2**40
    ) + make_regular_readings(
        "St. L'Été", generate_daily_cycle(30), parameter="humidity"
    )
    rows += make_regular_readings(
        "Daily", generate_daily_cycle(260), datetime(2023, 6, 1, 7), 24 * HOUR
    )
    rows += make_regular_readings(
        "Two-hourly", generate_daily_cycle(250), step=2 * HOUR
    ) + make_regular_readings("Minutes", generate_daily_cycle(240), step=HOUR / 60)
    rows += make_regular_readings(
        "Seconds", generate_daily_cycle(240), step=HOUR / 3600
    )
    rows += (
        make_regular_readings("Short", generate_daily_cycle(239))
        + make_regular_readings("Valueless", [None] * 240)
        + make_regular_readings("Stuck", [12.3] * 300)
    )
    rows += make_regular_readings(
        "No dust", generate_daily_cycle(5), parameter="no2"
    ) + make_regular_readings("Once", [3.0])
    # Late-arriving rows lift one city over the minimum row count and shift another's entire time grid.
    rows += make_regular_readings(
        "Latecomer", generate_daily_cycle(230)
    ) + make_regular_readings(
        "Latecomer", generate_daily_cycle(20), START + 230 * HOUR, arrived=late_arrival
    )
    rows += make_regular_readings("Shifted", generate_daily_cycle(250)) + [
        make_reading("Shifted", START - HOUR / 3, None, arrived=late_arrival)
    ]
    # Exactly half of the gaps are short, so the median gap depends on both middle values.
    for city, long_gap in (("Just hourly", 179), ("Just daily", 180)):
        minutes = np.cumsum([0] + [60, long_gap] * 125)
        rows += [
            make_reading(city, START + timedelta(minutes=int(offset)), value)
            for offset, value in zip(minutes, generate_daily_cycle(251))
        ]
    return rows


def packed(text: str | bytes) -> bytes:
    return gzip.compress(text.encode() if isinstance(text, str) else text, mtime=0)


def make_sensor_file(values: Iterable[float], start: datetime = START) -> bytes:
    lines = [
        f"{(start + index * HOUR).isoformat()}Z,pm25,{value}\n"
        for index, value in enumerate(values)
    ]
    return packed("datetime,parameter,value\n" + "".join(lines))


def make_archive_key(sensor, year, name: str) -> str:
    return f"records/csv.gz/locationid={sensor}/year={year}/{name}"


def make_archive_rows(objects: dict[str, bytes]) -> list[tuple]:
    return [
        (key, len(content), START + 30 * index * HOUR, content)
        for index, (key, content) in enumerate(objects.items())
    ]


_QUOTED_CSV_GZ = packed(
    '"value","remark",site,value,parameter\r\n1.25e1,"a, ""b""\r\nc","",9,pm25\r\n\r\n n/a\r\nNaN,, x \r\n'
)

_ARCHIVE_OBJECTS = {
    make_archive_key(1, 2024, "v2/twice.csv.gz"): b"a later, unreadable copy",
    make_archive_key(1, 2024, "month=03/a.csv.gz"): make_sensor_file(
        generate_daily_cycle(200)
    ),
    make_archive_key(1, 2024, "month=03/again.csv.gz"): make_sensor_file([1, 2]),
    make_archive_key(1, 2024, "b.csv"): make_sensor_file(
        generate_daily_cycle(150), START + 200 * HOUR
    ),
    make_archive_key(1, 2023, "_quoted: [1].csv.gz"): _QUOTED_CSV_GZ,
    make_archive_key(1, 2023, "month=01/"): b"",
    make_archive_key(1, 2015, "old.csv.gz"): make_sensor_file([1]),
    make_archive_key(1, "2024_old", "x.csv.gz"): make_sensor_file([1]),
    make_archive_key("01", 2024, "x.csv.gz"): make_sensor_file([1]),
    make_archive_key("unknown", 2024, "x.csv.gz"): make_sensor_file([1]),
    "staging/" + make_archive_key(1, 2024, "x.csv.gz"): make_sensor_file([1]),
    make_archive_key(2, 2016, ".empty"): b"",
    make_archive_key(2, 2016, "cut.csv.gz"): make_sensor_file(generate_daily_cycle(50))[
        :-9
    ],
    make_archive_key(2, 2025, "header.csv.gz"): packed("datetime,value\n"),
    make_archive_key(2, 2020, "wide.csv.gz"): packed("datetime,value\n1,2\n1,2,3\n"),
    make_archive_key(2**40, 2024, "a.csv.gz"): make_sensor_file([4, -999, 6]),
    make_archive_key(9, 2024, "a.csv.gz"): make_sensor_file([1]),
    make_archive_key(1, 2024, "month=03/twice.csv.gz"): make_sensor_file([5]),
    make_archive_key(1, 2024, "v2/again.csv.gz"): make_sensor_file([3]),
    # Object keys that cannot be used as file system paths without escaping.
    **{
        make_archive_key(2**40, 2023, name): make_sensor_file([2])
        for name in ("m//a", "./b", "../c", "d", "d/e", "%-/%=", "f/..")
    },
    "stray": b"",
    "stray/x": b"",
}

_LANDED_FILES = {
    "Gappy/Sensor_1/2024/a.csv.gz": _ARCHIVE_OBJECTS[
        make_archive_key(1, 2024, "month=03/a.csv.gz")
    ],
    "Gappy/Sensor_1/2024/b.csv": make_sensor_file(
        generate_daily_cycle(120), START + 200 * HOUR
    ),
    "Gappy/Sensor_1/2024/again.csv.gz": make_sensor_file([3])[:20],
    "Gappy/Sensor_1/2022/_gone.csv.gz": _QUOTED_CSV_GZ,
    "Gappy/Sensor_001/2024/b.csv": make_sensor_file([8]),
    "Gappy/Sensor_2/2016/cut.csv.gz": make_sensor_file([7, 8], START + HOUR),
    "Gappy/Sensor_2/loose.csv.gz": make_sensor_file([1]),
    "Gappy/Sensor_2/2016/deeper/x.csv.gz": make_sensor_file([1]),
    "Gappy/sensor_2/2016/x.csv.gz": make_sensor_file([1]),
    "Charts/Gappy/2024/overview.png": b"\x89PNG",
    "notes.txt": b"",
    ".St. L'Été/Sensor_5/2024/empty.csv.gz": b"",
    ".St. L'Été/Sensor_5/2024/few.csv.gz": make_sensor_file([1, 2]),
}


def tensors(run_id: int, hidden: int, layers: int, input_size: int = 5) -> list[tuple]:
    rng = np.random.default_rng(run_id)
    shapes = {"fc.bias": [1], "fc.weight": [1, hidden]}
    for k in range(layers):
        shapes[f"lstm.bias_hh_l{k}"] = shapes[f"lstm.bias_ih_l{k}"] = [4 * hidden]
        shapes[f"lstm.weight_hh_l{k}"] = [4 * hidden, hidden]
        shapes[f"lstm.weight_ih_l{k}"] = [4 * hidden, hidden if k else input_size]
    return [
        (run_id, name, shape, rng.uniform(-1, 1, math.prod(shape)).tolist())
        for name, shape in shapes.items()
    ]


def run(
    run_id: int,
    city: str,
    year: int = 2024,
    hidden: int = 2,
    layers: int = 2,
    batch_size=32,
    num_samples=100,
) -> tuple:
    return (
        run_id,
        city,
        datetime(year, 6, 1),
        hidden,
        layers,
        0.4,
        batch_size,
        0.001,
        200,
        num_samples,
    )


def _make_edge_case_runs() -> tuple[list[tuple], list[tuple]]:
    runs = [
        *(run(1, "Gappy"), run(2, "Gappy", batch_size=5), run(3, "Gappy", 2025)),
        *(
            run(4, "St. L'Été", 2025, 3, 1, None, None),
            run(5, "Stuck", layers=3, batch_size=0),
        ),
        *(
            run(6, "Daily"),
            run(7, "Minutes"),
            run(8, "Nowhere"),
            run(9, "Just daily", hidden=1, layers=11),
        ),
    ]
    weights = [
        tensor
        for run_row in runs
        if run_row[0] != 3
        for tensor in tensors(run_row[0], run_row[3], run_row[4])
    ]
    corruptions = [
        lambda rows: rows[1:],
        lambda rows: [(*rows[0][:3], [NAN]), *rows[1:]],
        lambda rows: [(*rows[0][:3], [None]), *rows[1:]],
        lambda rows: [(*rows[0][:3], [-INF]), *rows[1:]],
        lambda rows: [(*rows[0][:3], []), *rows[1:]],
        lambda rows: [(*rows[0][:2], [], [1.0]), *rows[1:]],
        lambda rows: [*rows[:-1], (*rows[-1][:2], [2, 8], rows[-1][3])],
        lambda rows: [*rows[:-1], (rows[0][0], "lstm.weight_ih_l01", *rows[-1][2:])],
        lambda rows: [*rows[:-1], (rows[0][0], "lstm.weight_ih_l2", *rows[-1][2:])],
        lambda rows: [*rows, (rows[0][0], "extra", [1], [0.0])],
        lambda rows: tensors(rows[0][0], 3, 2),
    ]
    for run_id, corrupt in enumerate(corruptions, start=20):
        runs.append(run(run_id, "Daily", 2025))
        weights += corrupt(tensors(run_id, 2, 2))
    runs.append(run(40, "Flat", layers=0))
    return runs, weights + tensors(40, 2, 0) + tensors(99, 2, 1)


def scaler(
    run_id: int, log_mean: float | None = 3.0, scale: float | None = 0.5
) -> list[tuple]:
    cyclical_features = [
        f"{unit}_{function}"
        for unit in ("month", "day_of_week")
        for function in ("sin", "cos")
    ]
    return [
        (run_id, "log_value", log_mean, scale),
        *[(run_id, name, 0.1, 0.8) for name in cyclical_features],
    ]


def _make_edge_case_scalers() -> list[tuple]:
    valid_rows = [row for run_id in (1, 2, 3, 4, 6, 7, 8, 30) for row in scaler(run_id)]
    return [
        *valid_rows,
        (4, "wind_speed", NAN, 0.0),
        *scaler(5, 9.0),
        *scaler(9, scale=0.0),
    ]


def forecasts(
    run_id: int, model: str, actuals, predictions, start: int = 0
) -> list[tuple]:
    pairs = enumerate(zip(actuals, predictions), start)
    return [
        (run_id, model, START + index * HOUR, actual, prediction)
        for index, (actual, prediction) in pairs
    ]


def _make_edge_case_forecasts() -> list[tuple]:
    rng, rows = np.random.default_rng(0), []
    for run_id, n in ((2, 60), (4, 1100), (99, 40)):
        for model, offset in (
            ("LSTM", 24),
            ("PERSISTENCE", 1),
            ("MA7", 0),
            ("MA30", 0),
            ("SMM", 0),
        ):
            actuals = generate_daily_cycle(n)[offset:]
            rows += forecasts(
                run_id,
                model,
                actuals,
                (actuals + rng.standard_t(2, n - offset)).tolist(),
                offset,
            )
    rows += forecasts(5, "PERSISTENCE", [3.0] * 4, [3.0] * 4) + forecasts(
        5, "LSTM", [3.0] * 4, [4.0] * 4
    )
    rows += forecasts(
        5, "SMM", [3.0, None, NAN, 3.0], [3.0, 1.0, 1.0, INF]
    ) + forecasts(5, "MA7", [NAN], [1.0])
    rows += [
        row
        for model in ("lstm", "Own", "LSTM")
        for row in forecasts(7, model, [1.0, 5.0], [2.0, 3.0])
    ]
    return rows + [
        row
        for model in ("lstm", "Own")
        for row in forecasts(8, model, [1.0, 5.0], [2.0, 3.0])
    ]


def _make_edge_case_epochs() -> list[tuple]:
    loss_curves = {
        2: [5.0, 4.0, 4.0, NAN, 3.0] + [3.0] * 15 + [0.1, 0.2],
        4: [None, NAN, -INF] * 6,
        5: [2.0] + [None] * 14 + [1.0] + [INF] * 15,
        99: [3.0, 2.0],
    }
    epoch_seconds = [2.0, None, 0.0, NAN, -1.0]
    return [
        (run_id, 2 * index + 1, loss, loss, epoch_seconds[index % 5])
        for run_id, curve in loss_curves.items()
        for index, loss in enumerate(curve)
    ]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    runs, weights = _make_edge_case_runs()
    sensors_by_city = {
        "Gappy": [1, 2, 2],
        "St. L'Été": [2**40, 1],
        "Stuck": [3],
        "Unmeasured": [4],
        "007": [2],
    }
    return {
        "city_sensors": [
            (city, sensor)
            for city, sensors in sensors_by_city.items()
            for sensor in sensors
        ],
        "archive_objects": make_archive_rows(_ARCHIVE_OBJECTS),
        "landed_files": [
            (path, START, content) for path, content in _LANDED_FILES.items()
        ],
        "readings": _make_edge_case_readings(),
        "saved_runs": runs,
        "saved_weights": weights,
        "saved_epochs": _make_edge_case_epochs(),
        "saved_forecasts": _make_edge_case_forecasts(),
        "saved_scalers": _make_edge_case_scalers(),
    }
