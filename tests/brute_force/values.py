"""Pure-Python reference helpers for parsing and normalizing scalar values."""

import hashlib
import json
import re
from contextlib import suppress
from datetime import datetime
from decimal import ROUND_HALF_UP, Context, Decimal

from fleetfuel.functions.labels import FEED_FUEL_NAMES
from fleetfuel.functions.text import PLACEHOLDERS

MALFORMED = object()


class JsonNumber(str):
    """A JSON number that preserves its original text representation."""


def load_json(text):
    try:
        return json.loads(
            text, parse_int=JsonNumber, parse_float=JsonNumber, parse_constant=int
        )
    except (TypeError, ValueError):
        return MALFORMED


def as_text(value):
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"), sort_keys=True)


def trim(text):
    return (text or "").strip()


def lower(text):
    return (text or "").replace("İ", "i").lower()


def fold(text):
    normalized = lower(text).translate(str.maketrans("ışğüöç", "isguoc"))
    return " ".join(
        "".join(char if char.isalnum() else " " for char in normalized).split()
    )


def real_value(text):
    return "" if trim(text) in PLACEHOLDERS else trim(text)


def plate(text):
    return re.sub(
        "^[0-9]+(?=[A-Z])",
        lambda match: f"{int(match[0]):02d}",
        re.sub("[ -]", "", trim(text).upper()),
    )


def normalize_identifier(text):
    return re.sub(r"^(-?[0-9]+)\.0+$", r"\1", re.sub("[ \xa0]", "", trim(text))) or None


def decimal(text, precision, scale):
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", text):
        return None
    value = Decimal(text).quantize(
        Decimal(10) ** -scale, ROUND_HALF_UP, Context(prec=200)
    )
    return value if abs(value) < 10 ** (precision - scale) else None


def strip_grouping_separators(text):
    separators = re.findall("[.,]", text or "")
    grouping_chars = " \xa0" + "".join(set(".,") - set(separators[-1:]))
    return "".join(
        "." if char == "," else char
        for char in trim(text)
        if char not in grouping_chars
    )


def parse_timestamp(text):
    text = re.sub(r"(?<=T..:..:..)(\.[0-9]{1,6})?Z?$", "", trim(text))
    formats = {
        "0000-00-00T00:00:00": "%Y-%m-%dT%H:%M:%S",
        "0000-00-00 00:00:00": "%Y-%m-%d %H:%M:%S",
        "0000-00-00": "%Y-%m-%d",
        "00.00.0000 00:00:00": "%d.%m.%Y %H:%M:%S",
        "00.00.0000 00:00": "%d.%m.%Y %H:%M",
        "00.00.0000": "%d.%m.%Y",
    }
    with suppress(KeyError, ValueError):
        return datetime.strptime(text, formats[re.sub("[0-9]", "0", text)])
    return None


def classify_feed_fuel(name):
    return next(
        (
            fuel
            for fuel, aliases in FEED_FUEL_NAMES.items()
            if lower(trim(name)) in aliases
        ),
        "other",
    )


def classify_upload_fuel(name):
    matched_fuels = [
        fuel
        for fuel, pattern in (
            ("motorin", "motorin|diesel"),
            ("gasoline_95", "95|benzin|kursunsuz"),
        )
        if re.search(pattern, fold(name))
    ]
    return [*matched_fuels, fold(name).replace(" ", "_")][0] if trim(name) else None


def digest(row, fields):
    payload = "|".join(
        "" if row[field] is None else str(row[field]) for field in fields.split()
    )
    return hashlib.sha256(payload.encode()).hexdigest()


def first_per_key(rows, key, sort_key):
    """Deduplicate rows by key, keeping the first row in sort order."""
    return list(
        {key(row): row for row in sorted(rows, key=sort_key, reverse=True)}.values()
    )
