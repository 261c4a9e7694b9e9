"""Vectorized parsing of CSV text into records, many files at a time.

Sensor files are small and may have ragged records, which Arrow's CSV reader rejects. Instead, the files in
a batch are concatenated, and quote parity distinguishes delimiters from commas and newlines in quoted fields.
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterator, Sequence
from typing import BinaryIO

import numpy as np
import pyarrow as pa

_BLOCK_BYTES = 4 << 20
_QUOTE, _COMMA, _LINE_FEED, _RETURN = b'",\n\r'
# Matches text in which every quote opens a field, closes it, or is escaped by doubling.
_WELL_QUOTED = re.compile(rb'[^"]*+(?:(?<![^,\n])(?:"[^"]*+")++(?=,|\r?\n|\Z)[^"]*+)*+')
# The csv module treats a lone carriage return as a line terminator, so these are replaced during
# parsing with a placeholder: a surrogate that cannot occur in valid UTF-8.
_STAND_IN = "\ud800"
_LONE_RETURN = re.compile(r"\r(?!\n)")
_FIELD = rb'(?:"[^"]*+")*+(?!")[^,\n]*+'
_WHOLE_RECORDS = re.compile(rb"(?:%s(?:,%s)*+\n)*+" % (_FIELD, _FIELD))


def iter_record_chunks(stream: BinaryIO, size: int) -> Iterator[bytes]:
    """Yield chunks of about ``size`` bytes from a stream, split on record boundaries."""
    remainder = b""
    while chunk := stream.read(max(size, len(remainder))):
        text = remainder + chunk
        end = (
            _WHOLE_RECORDS.match(text).end() if b'"' in text else text.rfind(b"\n") + 1
        )
        yield text[:end]
        remainder = text[end:]
    yield remainder


def normalize_csv(text: bytes) -> bytes:
    """Return the records with standard quoting and a trailing newline. Raises ``ValueError`` for malformed text."""
    decoded = None if text.isascii() else text.decode()
    if _WELL_QUOTED.fullmatch(text):
        return text + b"\r\n"
    csv.field_size_limit(2**31 - 1)
    # The appended blank line parses as an empty record unless the text ends inside an unterminated quote.
    lines = io.StringIO(
        _LONE_RETURN.sub(_STAND_IN, decoded or text.decode()) + "\n\n", newline="\n"
    )
    records = list(csv.reader(lines))
    output = io.StringIO()
    if records[-1]:
        raise ValueError("the text ends inside a quoted field")
    csv.writer(output, quoting=csv.QUOTE_ALL).writerows(records)
    return output.getvalue().replace(_STAND_IN, "\r").encode()


def _blocks(text: bytes) -> Iterator[tuple[int, int]]:
    """Yield ``(start, end)`` byte ranges of whole records, to keep intermediate arrays small."""
    start = 0
    while start < len(text):
        end = text.find(b"\n", min(start + _BLOCK_BYTES, len(text) - 1)) + 1
        in_quotes = text.count(b'"', start, end) % 2
        while in_quotes:
            line_start, end = end, text.find(b"\n", end) + 1
            in_quotes ^= text.count(b'"', line_start, end) % 2
        yield start, end
        start = end


def _split_block(data: np.ndarray) -> tuple[pa.LargeListArray, np.ndarray]:
    """Return a block's non-empty records and the end offset of each."""
    is_quote = data == _QUOTE
    is_line_feed = data == _LINE_FEED
    is_unquoted = ~np.logical_xor.accumulate(is_quote)
    is_delimiter = (is_line_feed | (data == _COMMA)) & is_unquoted
    is_crlf_start = (data == _RETURN) & np.roll(is_line_feed, -1) & is_unquoted
    # A quote is field content only if it is the second of an escaped pair.
    is_syntax = is_quote & (is_unquoted | ~np.roll(is_quote, 1)) | is_crlf_start

    field_ends = np.flatnonzero(is_delimiter)
    offsets = np.r_[
        0,
        field_ends
        - np.arange(len(field_ends))
        - np.searchsorted(np.flatnonzero(is_syntax), field_ends),
    ]
    content = pa.py_buffer(data[~(is_delimiter | is_syntax)])
    fields = pa.LargeStringArray.from_buffers(
        len(field_ends), pa.py_buffer(offsets), content
    )
    last_field_indices = np.flatnonzero(is_line_feed[field_ends])
    line_ends = field_ends[last_field_indices]
    is_non_empty = np.diff(line_ends, prepend=-1) > 1 + is_crlf_start[line_ends - 1]
    records = pa.LargeListArray.from_arrays(np.r_[0, last_field_indices + 1], fields)
    return records.filter(is_non_empty), line_ends[is_non_empty]


def split_records(texts: Sequence[bytes]) -> tuple[pa.LargeListArray, np.ndarray]:
    """Parse :func:`normalize_csv` outputs into non-empty records and offsets: each text's start, then the total."""
    joined = b"".join([*texts, b"\n"])
    data = np.frombuffer(joined, np.uint8)
    records = []
    record_ends = []
    for start, end in _blocks(joined):
        block_records, line_ends = _split_block(data[start:end])
        records.append(block_records)
        record_ends.append(start + line_ends)
    return pa.concat_arrays(records), np.searchsorted(
        np.concatenate(record_ends), np.cumsum([0, *map(len, texts)])
    )
