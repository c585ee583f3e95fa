"""Normalization of licence plates and card numbers, and hashing of event keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    concat,
    lit,
    regexp_replace,
    rlike,
    sha2,
    upper,
    when,
)

from fleetfuel.functions.text import (
    NO_BREAK_SPACE,
    null_if_empty,
    or_empty,
    trimmed,
    without,
)


def clean_plate(plate: Column | str) -> Column:
    """Normalize a plate to its canonical form: '6 ab-101' and '006AB101' both become '06AB101'. Null becomes ''."""
    compact = without(trimmed(upper(plate)), " -")
    # Prepend two zeros, then strip leading zeros so that a province code keeps at least two digits.
    # Plates without a province code lose only the two added zeros.
    padded = regexp_replace(
        concat(lit("00"), compact), "^(?:0+(?=[0-9]{2,}[A-Z])|00)", ""
    )
    already_clean = rlike(plate, lit(r"^[0-9]{2}[A-Z][0-9A-Z]*\z"))
    return when(already_clean, or_empty(plate)).otherwise(or_empty(padded))


def has_plate(plate: Column | str) -> Column:
    """Return whether the cleaned plate is non-empty. Cheaper than ``clean_plate``, which a filter would re-evaluate."""
    starts_with_digit = F.ascii(plate).between(ord("0"), ord("9"))
    return starts_with_digit | (btrim(trimmed(plate), lit(" -")) != "")


def normalize_plate_loose(plate: Column | str) -> Column:
    """Uppercase a plate and keep only Latin and Cyrillic letters and digits. Leading zeros are preserved."""
    return or_empty(regexp_replace(upper(plate), "[^A-ZА-ЯЁ0-9]", ""))


def card_number(text: Column | str) -> Column:
    """Trim a card number and strip the '.0' suffix that spreadsheets append. Null becomes ''."""
    return or_empty(regexp_replace(trimmed(text), r"\.0\z", ""))


def normalize_identifier(text: Column | str) -> Column:
    """Remove spaces from an identifier and, if it is numeric, strip an all-zero fraction. Null becomes ''."""
    compact = without(trimmed(text), " " + NO_BREAK_SPACE)
    return or_empty(regexp_replace(compact, r"^(-?[0-9]++)\.0+\z", "$1"))


def identifier(text: Column | str) -> Column:
    """Like ``normalize_identifier``, but return null if blank. Identifiers stay strings, so no digits are lost."""
    return null_if_empty(normalize_identifier(text))


def digest(*values: Column | str) -> Column:
    """Return the SHA-256 hash of the values joined by '|'. Nulls are treated as '' to preserve field positions."""
    return sha2(array_join(array(*values), "|", ""), 256)
