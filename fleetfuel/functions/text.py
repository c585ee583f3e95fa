"""Cleaning and normalization of Turkish, Russian and English text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_remove,
    btrim,
    coalesce,
    get,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    translate,
    trim,
    upper,
)

from fleetfuel.functions.arrays import string_array_literal

# All characters with the Unicode White_Space property. Spark's trim strips only ASCII spaces by default.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\u2028\u2029\u202f\u205f\u3000"
)
NO_BREAK_SPACE = "\xa0"

# Missing-value placeholders written by users and the telematics system.
PLACEHOLDERS = (
    "",
    "-",
    "--",
    "---",
    "-----",
    "нет данных",
    "Нет данных",
    "N/A",
    "n/a",
    "None",
    "none",
)


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITESPACE))


def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def null_if_empty(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def first_non_empty(*columns: Column | str) -> Column:
    """Return the first value that is neither null nor empty. Zero is not treated as empty."""
    return get(array_compact(array_remove(array(*columns), "")), 0)


def without(text: Column, characters: str) -> Column:
    """Remove all occurrences of the given characters."""
    for character in characters:
        text = replace(text, lit(character))
    return text


def first_match(text: Column | str, pattern: str) -> Column:
    """Return the first regex match, or null if there is none."""
    return get(regexp_extract_all(text, lit(pattern), 0), 0)


def trim_to_null(text: Column | str) -> Column:
    """Trim text for storage, converting blank values to null."""
    return null_if_empty(trimmed(text))


def to_lowercase(text: Column | str) -> Column:
    """Lowercase the text, mapping İ to a plain i rather than an i with a combining dot."""
    return lower(replace(text, lit("İ"), lit("i")))


def single_spaced(text: Column | str) -> Column:
    """Trim the text and collapse consecutive whitespace into a single space."""
    return trim(regexp_replace(text, r"(?U)\s+", " "))


def canonical_text(text: Column | str) -> Column:
    """Normalize case and whitespace for string comparison."""
    return or_empty(single_spaced(to_lowercase(text)))


def folded_text(text: Column | str) -> Column:
    """Normalize case, punctuation and Turkish letters for word matching."""
    transliterated = translate(to_lowercase(text), "ışğüöç", "isguoc")
    return or_empty(trim(regexp_replace(transliterated, r"[^\p{L}\p{N}]+", " ")))


def metadata_text(text: Column | str) -> Column:
    """Trim a descriptive field and replace missing-value placeholders with an empty string."""
    return or_empty(
        get(array_except(array(trimmed(text)), string_array_literal(PLACEHOLDERS)), 0)
    )


def fold_case(text: Column) -> Column:
    """Case-fold text for comparison, treating ё as е and keeping dotless ı distinct from i and I.

    The round trip through uppercase folds ß, ligatures and other letter variants. It would also
    map ı to i, so that letter is first replaced with a Unicode noncharacter as a sentinel.
    """
    escaped = replace(lower(text), lit("ı"), lit("\ufdd1"))
    return lower(translate(upper(escaped), "ЁΣ", "Еσ"))
