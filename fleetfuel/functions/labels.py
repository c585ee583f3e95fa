"""Fuel classes, provider brands, tank risk bands and display labels."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    map_from_arrays,
    replace,
    try_element_at,
    upper,
    when,
)

from fleetfuel.functions.arrays import string_array_literal
from fleetfuel.functions.text import folded_text, to_lowercase, trim_to_null, trimmed

# Full product names in the provider feeds, by fuel class.
FEED_FUEL_NAMES = {
    "diesel": (
        "motorin",
        "motorin ultra force",
        "motorin ecoforce",
        "motorin - shell vp diesel",
        "diesel",
        "eurodiesel",
    ),
    "gasoline": (
        "benzin",
        "kurşunsuz benzin",
        "kurşunsuz 95 - shell vp",
        "95 oktan",
        "98 oktan",
    ),
    "lpg": ("lpg", "otogaz"),
}
# Substrings that determine a fuel class or brand. The first matching entry takes precedence.
UPLOAD_FUEL_KEYWORDS = {
    "motorin": ("motorin", "diesel"),
    "gasoline_95": ("95", "benzin", "kursunsuz"),
}
ARCHIVE_FUEL_KEYWORDS = {
    "DIESEL": ("DIZEL", "DİZEL", "DIESEL", "MOTORIN", "MOTORİN"),
    "GASOLINE_95": ("95", "BENZIN", "BENZİN", "GASOLINE"),
}
BRAND_KEYWORDS = {
    "Shell": ("shell",),
    "Petrol": ("petrol", "po"),
    "Turpak": ("turpak",),
}

# User-facing labels.
BUCKET_LABELS = {
    "combined": "Общий",
    "turpak": "Turpak",
    "cards": "Карты Shell и Petrol",
}
UNKNOWN_LABEL = "—"
UNKNOWN_LEVEL = "нет данных"
CRITICAL_LEVEL = "критично"
LOW_LEVEL = "низкий остаток"
NORMAL_LEVEL = "норма"
HIGH_LEVEL = "высокий остаток"


def lookup_value(key: Column | str, mapping: Mapping[str, str]) -> Column:
    """Look up the key in a small static mapping, returning null if it is missing."""
    return try_element_at(
        map_from_arrays(
            string_array_literal(mapping), string_array_literal(mapping.values())
        ),
        key,
    )


def _classify_by_keywords(
    text: Column, keywords: Mapping[str, Sequence[str]], default: Column
) -> Column:
    def prepend_case(acc: Column, label: str) -> Column:
        return when(text.rlike("|".join(keywords[label])), label).otherwise(acc)

    return reduce(prepend_case, reversed(keywords), default)


def feed_fuel_class(name: Column | str) -> Column:
    """Return 'diesel', 'gasoline' or 'lpg' for a known product name, otherwise 'other'."""
    class_by_product = {
        product: fuel
        for fuel, products in FEED_FUEL_NAMES.items()
        for product in products
    }
    return coalesce(
        lookup_value(to_lowercase(trimmed(name)), class_by_product), lit("other")
    )


def upload_fuel_class(name: Column | str) -> Column:
    """Return 'motorin' or 'gasoline_95', falling back to the normalized name with underscores; null if blank."""
    normalized = folded_text(name)
    fallback = when(trimmed(name) != "", replace(normalized, lit(" "), lit("_")))
    return _classify_by_keywords(normalized, UPLOAD_FUEL_KEYWORDS, fallback)


def archive_fuel_class(name: Column | str) -> Column:
    """Return 'DIESEL' or 'GASOLINE_95', falling back to the trimmed name; null if blank."""
    return _classify_by_keywords(upper(name), ARCHIVE_FUEL_KEYWORDS, trim_to_null(name))


def brand_label(source: Column | str) -> Column:
    """Return the provider's brand. Only legacy or unknown source names need keyword matching."""
    exact_match = lookup_value(
        source, {"shell_excel": "Shell", "petrol": "Petrol", "turpak": "Turpak"}
    )
    fallback = coalesce(trim_to_null(source), lit(UNKNOWN_LABEL))
    return coalesce(
        exact_match,
        _classify_by_keywords(folded_text(source), BRAND_KEYWORDS, fallback),
    )


def bucket_label(bucket: Column) -> Column:
    """Return the display label for a limit bucket. Unknown buckets pass through unchanged."""
    return coalesce(lookup_value(bucket, BUCKET_LABELS), bucket)


def mode_label(limit_mode: Column, unlimited: Column) -> Column:
    """Return the display label for a vehicle's limit mode."""
    return (
        when(unlimited, "Безлимит")
        .when(limit_mode == "separate", "Раздельный")
        .otherwise("Общий")
    )


def risk_band(level_pct: Column) -> Column:
    """Map a tank level in percent to its low-fuel risk band."""
    return (
        when(level_pct.isNull(), UNKNOWN_LEVEL)
        .when(level_pct < 20, CRITICAL_LEVEL)
        .when(level_pct < 40, LOW_LEVEL)
        .when(level_pct < 70, NORMAL_LEVEL)
        .otherwise(HIGH_LEVEL)
    )
