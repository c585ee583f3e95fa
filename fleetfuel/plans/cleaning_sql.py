"""DuckDB reference queries for the cleaning rules. Tests compare the Spark results against these queries.

The helper functions return SQL fragments reused by the other ``*_sql`` modules.
"""

_WHITESPACE_PATTERN = r"[\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def trim_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def safe_text(text: str) -> str:
    return f"nullif({trim_whitespace(text)}, '')"


def to_lowercase(text: str) -> str:
    return f"lower(replace({text}, 'İ', 'i'))"


def canonicalize_text(text: str) -> str:
    return f"coalesce(regexp_replace({to_lowercase(trim_whitespace(text))}, '{_WHITESPACE_PATTERN}+', ' ', 'g'), '')"


def fold_text(text: str) -> str:
    transliterated = f"translate({to_lowercase(text)}, 'ışğüöç', 'isguoc')"
    return (
        rf"coalesce(trim(regexp_replace({transliterated}, '[^\pL\pN]+', ' ', 'g')), '')"
    )


def clean_plate(text: str) -> str:
    compact = f"regexp_replace({trim_whitespace(f'upper({text})')}, '[ -]', '', 'g')"
    unpadded = rf"regexp_replace({compact}, '^0+([0-9]+[A-Z])', '\1')"
    return rf"coalesce(regexp_replace({unpadded}, '^([0-9][A-Z])', '0\1'), '')"


def _remove_spaces(text: str) -> str:
    return f"replace(replace({trim_whitespace(text)}, ' ', ''), chr(160), '')"


def identifier(text: str) -> str:
    return (
        rf"nullif(regexp_replace({_remove_spaces(text)}, '^(-?[0-9]+)\.0+$', '\1'), '')"
    )


def _parse_decimal(text: str, data_type: str) -> str:
    return rf"try_cast(regexp_extract({text}, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') AS {data_type})"


def parse_archive_number(text: str, data_type: str) -> str:
    return _parse_decimal(
        f"replace(replace({trim_whitespace(text)}, ' ', ''), ',', '.')", data_type
    )


def main_class(name: str) -> str:
    product = to_lowercase(trim_whitespace(name))
    return f"""CASE WHEN {product} IN ('motorin', 'motorin ultra force', 'motorin ecoforce',
                                       'motorin - shell vp diesel', 'diesel', 'eurodiesel') THEN 'diesel'
        WHEN {product} IN ('benzin', 'kurşunsuz benzin', 'kurşunsuz 95 - shell vp', '95 oktan', '98 oktan')
            THEN 'gasoline'
        WHEN {product} IN ('lpg', 'otogaz') THEN 'lpg'
        ELSE 'other' END"""


def upload_class(name: str) -> str:
    return f"""CASE WHEN {safe_text(name)} IS NULL THEN NULL
        WHEN regexp_matches({fold_text(name)}, 'motorin|diesel') THEN 'motorin'
        WHEN regexp_matches({fold_text(name)}, '95|benzin|kursunsuz') THEN 'gasoline_95'
        ELSE replace({fold_text(name)}, ' ', '_') END"""


def archive_class(name: str) -> str:
    return f"""CASE WHEN regexp_matches(upper({name}), 'D[Iİ]ZEL|DIESEL|MOTOR[Iİ]N') THEN 'DIESEL'
        WHEN regexp_matches(upper({name}), '95|BENZ[Iİ]N|GASOLINE') THEN 'GASOLINE_95'
        ELSE {safe_text(name)} END"""


def parse_timestamp(text: str) -> str:
    formats_by_pattern = {
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?Z?": "%Y-%m-%dT%H:%M:%S",
        r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d": "%Y-%m-%d %H:%M:%S",
        r"\d{4}-\d\d-\d\d": "%Y-%m-%d",
        r"\d\d\.\d\d\.\d{4} \d\d:\d\d:\d\d": "%d.%m.%Y %H:%M:%S",
        r"\d\d\.\d\d\.\d{4} \d\d:\d\d": "%d.%m.%Y %H:%M",
        r"\d\d\.\d\d\.\d{4}": "%d.%m.%Y",
    }
    text = trim_whitespace(text)
    when_clauses = (
        f"WHEN regexp_full_match({text}, '{pattern}') THEN try_strptime(left({text}, 19), '{fmt}')"
        for pattern, fmt in formats_by_pattern.items()
    )
    return f"CASE {' '.join(when_clauses)} END"


SALE_TIME_TEXT = "coalesce(nullif(sale_begin, ''), nullif(sale_end, ''))"
_AMOUNT_TYPE = "DECIMAL(18,4)"

CLEAN_PLATES = f"""
SELECT ingest_seq, {clean_plate("license_plate_nr")} AS plate, plate IS DISTINCT FROM license_plate_nr AS changed
FROM turpak_sales"""

CLEAN_NUMBERS = rf"""
WITH compact AS (SELECT ingest_seq, total, {_remove_spaces("total")} AS bare FROM turpak_sales),
pointed AS (
    SELECT *,
           CASE WHEN regexp_matches(bare, ',.*\.[^,]*$') THEN replace(bare, ',', '')
                WHEN contains(bare, ',') THEN replace(replace(bare, '.', ''), ',', '.')
                ELSE bare END AS plain
    FROM compact)
SELECT ingest_seq,
       coalesce({_parse_decimal("plain", _AMOUNT_TYPE)}, 0) AS main_value,
       {_parse_decimal("regexp_replace(plain, '[^0-9.-]', '', 'g')", _AMOUNT_TYPE)} AS upload_value,
       {parse_archive_number("total", _AMOUNT_TYPE)} AS archive_value,
       {_parse_decimal("replace(bare, ',', '.')", _AMOUNT_TYPE)} AS limit_value,
       try_cast(regexp_extract(replace(total, ',', '.'), '-?[0-9]+(\.[0-9]+)?') AS DECIMAL(18,2)) AS percent_value
FROM pointed"""

CLEAN_IDENTIFIERS = rf"""
SELECT ingest_seq,
       coalesce(regexp_replace({trim_whitespace("id_unit_code")}, '\.0$', ''), '') AS card_no,
       {identifier("id_unit_code")} AS identifier
FROM turpak_sales"""

CLEAN_TEXT = f"""
SELECT ingest_seq,
       {safe_text("group_name")} AS safe_text,
       {canonicalize_text("group_name")} AS canonical_text,
       {fold_text("group_name")} AS folded_text,
       CASE WHEN safe_text NOT IN ('-', '--', '---', '-----', 'нет данных', 'Нет данных', 'N/A', 'n/a', 'None', 'none')
            THEN safe_text ELSE '' END AS metadata_text
FROM turpak_sales"""

CLASSIFY_FUEL = f"""
SELECT ingest_seq,
       {main_class("product_name")} AS main_class,
       {upload_class("product_name")} AS upload_class,
       {archive_class("product_name")} AS archive_class
FROM turpak_sales"""

CLEAN_TIMESTAMPS = f"""
WITH timed AS (SELECT *, {parse_timestamp(SALE_TIME_TEXT)} AS stated FROM turpak_sales)
SELECT ingest_seq,
       {parse_timestamp("sale_begin")} AS parsed_dt,
       coalesce(stated, load_date::TIMESTAMP) AS archive_dt,
       stated IS NULL AS used_fallback,
       epoch(archive_dt)::BIGINT - 3 * 3600 AS epoch_seconds
FROM timed"""
