"""Which fields raw files hold, against those that the loads expect."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart import schemas

VALUE_TYPES = {str: "string", float: "number", bool: "boolean", type(None): "null", dict: "object", list: "array"}
MISSING = "missing"


def _no_number(text: str) -> None:
    raise ValueError(f"{text} is not JSON")


def record_fields(text: str) -> dict[str, str] | None:
    """The type of every top-level value of the one JSON object that ``text`` holds; None if it holds anything else.

    Of a key given twice the last value counts.
    """
    try:
        # all numbers are read as floats: their type is asked for, not their value
        record = json.loads(text.removeprefix("\ufeff").strip(" \t\n\x0b\x0c\r"), parse_int=float, parse_constant=_no_number)
    except (ValueError, RecursionError):
        return None
    if not isinstance(record, dict):
        return None
    return {key.encode("utf-8", "replace").decode(): VALUE_TYPES[type(value)] for key, value in record.items()}


def field_types(records: DataFrame, text: str, expected: list[str]) -> DataFrame:
    """Per top-level field and type of its value: in how many records it occurs, and the first file of them.

    ``records`` has file_path and the column ``text``. Expected fields that
    records lack count as missing. Every batch is counted where it is read, so
    only counts travel.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(path, record_fields(line)) for path, line in zip(batch["file_path"], batch[text])]
            rows = [(path, *item) for path, fields in found if fields is not None for item in (dict.fromkeys(expected, MISSING) | fields).items()]
            table = pd.DataFrame(rows, columns=["file_path", "field", "value_type"])
            yield table.groupby(["field", "value_type"], as_index=False).agg(records=("field", "size"), first_file=("file_path", "min"))

    counted = records.select("file_path", text).dropna().mapInPandas(count, "field string, value_type string, records bigint, first_file string")
    return counted.groupBy("field", "value_type").agg(F.sum("records").alias("records"), F.min("first_file").alias("first_file"))


def source_field_drift(log_lines: DataFrame, song_files: DataFrame) -> DataFrame:
    """The fields of raw log and song files with their types, and whether the staging tables have a column for them.

    Lines and files that are not exactly one JSON object are left out; the
    loads put those into quarantine.
    """
    parts = []
    for source, records, text, layout in [("log", log_lines, "line", schemas.STAGING_EVENTS), ("song", song_files, "body", schemas.STAGING_SONGS)]:
        expected = layout.fieldNames()
        parts.append(field_types(records, text, expected).select(
            F.lit(source).alias("source"), "field", "value_type", F.col("field").isin(expected).alias("expected"), "records", "first_file"
        ))
    return parts[0].unionByName(parts[1])
