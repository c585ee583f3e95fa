"""Parse JSON exports: an array of records, an object of equal-length column arrays, or a single record."""

import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from fleetfuel.sources.json_text import as_text, objects_among, read_json

# Pickle by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _rows(content: bytes | None) -> list[tuple[int, list]] | None:
    try:
        document = read_json((content or b"").decode("utf-8-sig"))
    except ValueError:
        return None
    if isinstance(document, list):
        records = list(objects_among(document))
        header = list(dict.fromkeys(key for record in records for key in record))
        rows = (map(record.get, header) for record in records)
    elif isinstance(document, dict):
        header, values = list(document), document.values()
        is_columnar = (
            all(isinstance(value, list) for value in values)
            and len(set(map(len, values))) <= 1
        )
        rows = zip(*values) if is_columnar else [values]
    else:
        return None
    return list(enumerate([header, *(list(map(as_text, row)) for row in rows)], 1))


def _decode_batch(contents: pa.Array) -> pa.Array:
    row_type = pa.struct({"row_no": pa.int32(), "cells": pa.list_(pa.string())})
    return pa.array(
        [_rows(content.as_py()) for content in contents], pa.list_(row_type)
    )


def parse_json_rows(content: Column) -> Column:
    """Parse an export into numbered rows of strings, starting with a header of all keys. Return null if invalid."""
    return arrow_udf(_decode_batch, "array<struct<row_no: int, cells: array<string>>>")(
        content
    )
