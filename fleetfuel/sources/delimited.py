"""Parse CSV files whose encoding and delimiter vary per file.

Spark's CSV source supports one encoding and one delimiter per scan. This module detects both from each file's
bytes, splits the file into lines and parses each line with ``from_csv``, so one query can read a folder of mixed
files. Files large enough to be split are read with Spark's CSV source instead; see ``csv_scans``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    coalesce,
    concat,
    decode,
    flatten,
    from_csv,
    is_valid_utf8,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    split,
    transform,
    translate,
    try_validate_utf8,
    when,
)

from fleetfuel.functions.arrays import (
    element_at_position,
    evaluate_once,
    string_array_literal,
)
from fleetfuel.functions.text import or_empty

# Supported delimiters, in tie-breaking order.
DELIMITERS = (";", ",", "\t", "|")
# Quotes inside a quoted field are escaped by doubling.
CSV_QUOTE_OPTIONS = {"escape": '"'}

# Spark cannot decode cp1254, so decode as Latin-1 and translate the characters that differ.
_LATIN1_TO_CP1254 = {
    chr(code): bytes([code]).decode("cp1254", "ignore") for code in range(0x80, 0x100)
}
_UNDEFINED_IN_CP1254 = "".join(
    latin for latin, turkish in _LATIN1_TO_CP1254.items() if not turkish
)
_CP1254_REPLACEMENTS = {
    latin: turkish
    for latin, turkish in _LATIN1_TO_CP1254.items()
    if turkish not in ("", latin)
}

# Matches a quoted field, which may contain line breaks and delimiters. ";" is a placeholder for the file's delimiter.
_QUOTED_FIELD_PATTERN = r'(?<![^;\n])"((?:[^"]++|"")*+)"?'
_LINE_PATTERN = rf"(?:{_QUOTED_FIELD_PATTERN}|[^\"\r\n]++|\"|\r(?!\n))++"
_FIELDS_PER_GROUP = 16
_FIELD_GROUP_PATTERN = (
    rf"\G(?:(?:{_QUOTED_FIELD_PATTERN})?+[^;]*+[;]){{{_FIELDS_PER_GROUP}}}"
)
# Sentinels (Unicode noncharacters) that mark text after a closing quote during quote normalization.
_OPEN, _CLOSE = "\ufdd0", "\ufdd1"


def detect_encoding(content: Column) -> Column:
    """Return the first of 'utf-8', 'cp1254' and 'latin-1' that can decode the bytes."""
    return (
        when(is_valid_utf8(content.cast("string")), "utf-8")
        .when(
            decode(content, "ISO-8859-1").rlike(f"[{_UNDEFINED_IN_CP1254}]"), "latin-1"
        )
        .otherwise("cp1254")
    )


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8 and strip the byte-order mark. Return null for invalid UTF-8."""
    return regexp_replace(try_validate_utf8(content.cast("string")), r"^\x{feff}", "")


def as_cp1254(latin: Column) -> Column:
    """Reinterpret text that was decoded as Latin-1 as cp1254."""
    return translate(
        latin, "".join(_CP1254_REPLACEMENTS), "".join(_CP1254_REPLACEMENTS.values())
    )


def decode_text(content: Column) -> Column:
    """Decode bytes using the encoding returned by ``detect_encoding``."""
    latin = decode(content, "ISO-8859-1")
    return coalesce(
        decode_utf8(content),
        when(detect_encoding(content) == "cp1254", as_cp1254(latin)),
        latin,
    )


def detect_delimiter(text: Column) -> Column:
    """Return the most frequent unquoted delimiter in the header line."""
    header = regexp_extract(text, r'(?:"[^"]*+"|[^"\r\n]++)++', 0)
    unquoted_text = regexp_replace(header, '"[^"]*+"', "")
    delimiters = string_array_literal(DELIMITERS)
    stripped_lengths = evaluate_once(
        unquoted_text,
        lambda line: transform(delimiters, lambda sep: length(replace(line, sep))),
    )
    return evaluate_once(
        stripped_lengths,
        lambda lengths: element_at_position(
            delimiters, array_position(lengths, array_min(lengths))
        ),
    )


def _substitute_delimiter(pattern: str, delimiter: Column) -> Column:
    return replace(lit(pattern), lit(";"), delimiter)


def split_csv_lines(text: Column, delimiter: Column) -> Column:
    """Split CSV text into records, preserving quoted line breaks and skipping empty lines."""
    return regexp_extract_all(text, _substitute_delimiter(_LINE_PATTERN, delimiter), 0)


def count_fields(line: Column, delimiter: Column) -> Column:
    """Count the fields in a line, ignoring delimiters inside quotes."""
    unquoted_text = regexp_replace(
        line, _substitute_delimiter(_QUOTED_FIELD_PATTERN, delimiter), lit("")
    )
    return evaluate_once(
        unquoted_text, lambda text: length(text) - length(replace(text, delimiter)) + 1
    )


def _normalize_quotes(line: Column, delimiter: Column) -> Column:
    """Move each closing quote to the end of its field, so Spark neither trims the text after it nor keeps the quotes."""
    marked = regexp_replace(
        line,
        _substitute_delimiter(f"{_QUOTED_FIELD_PATTERN}([^;]*+)", delimiter),
        lit(f'"$1{_OPEN}$2{_CLOSE}'),
    )
    escaped = regexp_replace(marked, rf'((?:{_OPEN}|\G(?!^))[^"{_CLOSE}]*+)"', '$1""')
    return translate(escaped, _CLOSE + _OPEN, '"')


def parse_csv_cells(line: Column, delimiter: Column) -> Column:
    """Parse a line into an array of unquoted, untrimmed fields. Empty fields become ''.

    Spark's parser requires a fixed number of fields, so lines with quotes are parsed in fixed-size groups. The cost
    of parsing a line therefore depends on its own length rather than on the widest line.
    """
    field_names = [f"field_{index}" for index in range(_FIELDS_PER_GROUP)]
    schema = ", ".join(f"{name} string" for name in (*field_names, "rest"))

    def parse_group(group: Column) -> Column:
        parsed = (
            when(
                delimiter == sep,
                from_csv(group, schema, {**CSV_QUOTE_OPTIONS, "sep": sep}),
            )
            for sep in DELIMITERS
        )
        return evaluate_once(
            coalesce(*parsed),
            lambda record: array(*(or_empty(record[name]) for name in field_names)),
        )

    padded = concat(
        _normalize_quotes(line, delimiter), repeat(delimiter, _FIELDS_PER_GROUP)
    )
    groups = regexp_extract_all(
        padded, _substitute_delimiter(_FIELD_GROUP_PATTERN, delimiter), 0
    )
    parsed_fields = F.slice(
        flatten(transform(groups, parse_group)), 1, count_fields(line, delimiter)
    )
    return when(line.contains('"'), parsed_fields).otherwise(
        split(line, concat(lit("\\"), delimiter))
    )
