"""Incremental file readers for cases where Spark's readers would load the whole file."""

from __future__ import annotations

import csv
import io
import json
import re
import sys
from collections.abc import Iterator
from typing import TextIO

from pyspark import cloudpickle

from doorstep.task_files import open_file

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_READ_CHARACTERS = 1 << 16
_NON_WHITESPACE_PATTERN = re.compile(r"[^ \t\r\n]")
# Only JSON strings and numbers can be longer, so an error further from the end of the buffer is a
# syntax error rather than a truncated token.
_MAX_TOKEN_LENGTH = 16


def csv_header(path: str) -> list[str] | None:
    """Return the first non-blank record of a CSV file, or None if there is none."""
    with _open_text(path) as text:
        records = csv.reader(text, strict=True)
        return next(
            (
                record
                for record in records
                if ",".join(record).strip() or record == [""]
            ),
            None,
        )


def iter_json_array_elements(path: str) -> Iterator[str | None]:
    """Yield each array element as raw JSON, or a single None if the file is not a valid array.

    The file is validated in a separate first pass so that a truncated file yields no partial data.
    """
    try:
        with _open_text(path) as text:
            for _ in _JsonArrayReader(text):
                pass
    except (ValueError, RecursionError):
        yield None
    else:
        with _open_text(path) as text:
            yield from _JsonArrayReader(text)


def _open_text(path: str) -> TextIO:
    return io.TextIOWrapper(
        open_file(path, decompress=True), "utf-8-sig", "replace", newline=""
    )


class _JsonArrayReader:
    """A streaming JSON array parser that buffers little more than the current element."""

    def __init__(self, text: TextIO):
        self._text, self._window, self._at = text, "", 0
        self._decoder = json.JSONDecoder(parse_int=str, parse_float=str)

    def __iter__(self) -> Iterator[str]:
        self._take("[")
        token = self._take("]") if self._peek() == "]" else ","
        while token == ",":
            yield self._element()
            token = self._take(",", "]")
        if self._peek():
            raise ValueError("text follows the array")

    def _element(self) -> str:
        self._peek()
        while True:
            try:
                _, end = self._decoder.raw_decode(self._window, self._at)
            except json.JSONDecodeError as error:
                maybe_truncated = self._is_near_end(error.pos) or error.msg.startswith(
                    "Unterminated"
                )
                if not (maybe_truncated and self._read_more()):
                    raise
            else:
                if not (self._is_near_end(end) and self._read_more()):
                    element, self._at = self._window[self._at : end], end
                    return element

    def _take(self, *expected: str) -> str:
        if (token := self._peek()) not in expected:
            raise ValueError(f"expected one of {expected}, not {token!r}")
        self._at += 1
        return token

    def _peek(self) -> str:
        """Skip whitespace and return the next character without consuming it (empty at EOF)."""
        while not (match := _NON_WHITESPACE_PATTERN.search(self._window, self._at)):
            self._at = len(self._window)
            if not self._read_more():
                return ""
        self._at = match.start()
        return match[0]

    def _is_near_end(self, position: int) -> bool:
        return position + _MAX_TOKEN_LENGTH >= len(self._window)

    def _read_more(self) -> bool:
        chunk = self._text.read(max(_READ_CHARACTERS, len(self._window) - self._at))
        if chunk:
            self._window, self._at = self._window[self._at :] + chunk, 0
        return bool(chunk)
