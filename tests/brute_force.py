"""Naive reference implementations of logic that has no SQL equivalent. They share no code with the library."""

from __future__ import annotations

import gzip
import math
import re
import zlib

import numpy as np

from tests.compare import connect_duckdb


def split_csv(text: str) -> list[list[str]] | None:
    """Parse CSV one character at a time. Return the non-empty records, or ``None`` on an unterminated quote."""
    records = []
    record = []
    field = ""
    state = "line start"
    pos = 0
    while pos < len(text):
        char, pos = text[pos], pos + 1
        if state == "quoted":
            if char != '"':
                field += char
            elif text[pos : pos + 1] == '"':
                field, pos = field + char, pos + 1
            else:
                state = "plain"
        elif char == "\r" and text[pos : pos + 1] == "\n":
            continue
        elif char == "\n":
            if state != "line start":
                records.append([*record, field])
            record, field, state = [], "", "line start"
        elif char == ",":
            record = [*record, field]
            field = ""
            state = "field start"
        elif char == '"' and state != "plain":
            state = "quoted"
        else:
            field, state = field + char, "plain"
    if state == "quoted":
        return None
    return records if state == "line start" else [*records, [*record, field]]


def read_file(content: bytes) -> tuple[str, list[str], list[list[str]]]:
    """Parse a gzipped CSV file and return its status, header and records."""
    try:
        raw = gzip.decompress(content or b"no gzip")
    except (OSError, EOFError, zlib.error):
        return "bad_gzip", [], []
    try:
        records = split_csv(raw.decode())
    except UnicodeDecodeError:
        records = None
    if not records or any(len(record) > len(records[0]) for record in records):
        return "bad_csv", [], []
    return "ok", records[0], records[1:]


def _parse_number(text: str | None) -> float | None:
    if text and set(text) <= set("0123456789+-.eE"):
        try:
            return float(text) if math.isfinite(float(text)) else None
        except ValueError:
            pass
    return None


def parse_path(path: str) -> tuple | None:
    match = re.fullmatch(r"([^/]+)/Sensor_([0-9]{1,18})/([0-9]{4})/([^/]+)", path)
    return match and (match[1], int(match[2]), int(match[3]), match[4])


def consolidate(files: dict[str, bytes]) -> list[tuple]:
    """Return rows of city, sensor_id, year, file_name, site, datetime, parameter, units, remark and value."""
    rows = []
    for path, content in files.items():
        _, header, records = read_file(content)
        for record in records if parse_path(path) else []:
            fields = dict(reversed(list(zip(header, record + [""] * len(header)))))
            string_values = [
                fields.get(name) or None
                for name in ("site", "datetime", "parameter", "units", "remark")
            ]
            rows.append(
                (*parse_path(path), *string_values, _parse_number(fields.get("value")))
            )
    return rows


def expected_downloads(data_dir: str) -> dict[str, tuple[str, bytes]]:
    """Map each download path to its expected object key and content."""
    with connect_duckdb(data_dir) as connection:
        sensors = connection.sql("FROM city_sensors").fetchall()
        objects = sorted(
            connection.sql("SELECT object_key, content FROM archive_objects").fetchall()
        )
    return {
        f"{city}/Sensor_{sensor}/{year}/{key.rsplit('/', 1)[1]}": (key, content)
        for key, content in objects
        for city, sensor in sensors
        for year in range(2016, 2026)
        if key.startswith(f"records/csv.gz/locationid={sensor}/year={year}/")
        and not key.endswith("/")
    }


def lstm_forward(tensors: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    """Run the standard LSTM forward pass on ``x`` of shape (samples, steps, inputs). Supports complex weights."""

    def sigmoid(z):
        return 1 / (1 + np.exp(-z))

    activations = list(np.swapaxes(x, 0, 1))
    for layer in range(len(tensors) // 4):
        w_ih, w_hh, b_ih, b_hh = (
            tensors[f"lstm.{name}_l{layer}"]
            for name in ("weight_ih", "weight_hh", "bias_ih", "bias_hh")
        )
        h = c = np.zeros((len(x), w_hh.shape[1]))
        for step, inputs in enumerate(activations):
            i, f, g, o = np.split(inputs @ w_ih.T + b_ih + h @ w_hh.T + b_hh, 4, axis=1)
            c = sigmoid(f) * c + sigmoid(i) * np.tanh(g)
            activations[step] = h = sigmoid(o) * np.tanh(c)
    return (activations[-1] @ tensors["fc.weight"].T + tensors["fc.bias"])[:, 0]


def loss_gradients(
    tensors: dict[str, np.ndarray], x: np.ndarray, y: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute MSE gradients by complex-step differentiation, which is accurate to machine precision."""
    gradients = {name: np.zeros(tensor.shape) for name, tensor in tensors.items()}
    for name, tensor in tensors.items():
        for index in np.ndindex(tensor.shape):
            perturbed = tensor.astype(complex)
            perturbed[index] += 1e-30j
            gradients[name][index] = (
                np.mean((lstm_forward({**tensors, name: perturbed}, x) - y) ** 2).imag
                / 1e-30
            )
    return gradients


def batch_losses(
    tensors: dict[str, np.ndarray], x: np.ndarray, y: np.ndarray, batch_size: int
) -> list[float]:
    squared_errors = (lstm_forward(tensors, x) - y) ** 2
    return [
        squared_errors[start : start + batch_size].mean()
        for start in range(0, len(y), batch_size)
    ]


class ReferenceAdamTrainer:
    def __init__(self, tensors: dict[str, np.ndarray], learning_rate: float):
        self.tensors = dict(tensors)
        self.rate = learning_rate
        self.steps = 0
        self.first = dict.fromkeys(tensors, 0.0)
        self.second = dict.fromkeys(tensors, 0.0)

    def one_pass(self, x: np.ndarray, y: np.ndarray, batch_size: int) -> list[float]:
        """Train for one epoch with an Adam step per batch, and return each batch's loss before its update."""
        losses = []
        for start in range(0, len(y), batch_size):
            batch, self.steps = (
                x[start : start + batch_size],
                y[start : start + batch_size],
            ), self.steps + 1
            losses += batch_losses(self.tensors, *batch, batch_size)
            for name, gradient in loss_gradients(self.tensors, *batch).items():
                self.first[name] = 0.9 * self.first[name] + 0.1 * gradient
                self.second[name] = 0.999 * self.second[name] + 0.001 * gradient**2
                denom = np.sqrt(self.second[name] / (1 - 0.999**self.steps)) + 1e-8
                self.tensors[name] = (
                    self.tensors[name]
                    - self.rate * self.first[name] / (1 - 0.9**self.steps) / denom
                )
        return losses
