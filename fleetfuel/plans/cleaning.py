"""Queries that apply each cleaning rule to the raw pump sales so its output can be inspected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetfuel.functions import labels, numbers, text
from fleetfuel.functions.identifiers import card_number, clean_plate, identifier
from fleetfuel.functions.times import to_epoch_seconds, parse_time
from fleetfuel.operators.archive import ARCHIVE_OFFSET, archive_time, reported_sale_time
from fleetfuel.plans.folder import read
from fleetfuel.tables import TURPAK_SALES


def clean_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each sale's license plate and flag the plates that changed."""
    cleaned_df = read(spark, data_dir, TURPAK_SALES).withColumn(
        "plate", clean_plate("license_plate_nr")
    )
    return cleaned_df.selectExpr(
        "ingest_seq", "plate", "plate IS DISTINCT FROM license_plate_nr AS changed"
    )


def clean_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each sale's total with all five number parsers."""
    amount_type = "decimal(18,4)"
    return read(spark, data_dir, TURPAK_SALES).select(
        "ingest_seq",
        numbers.zero_if_null(
            numbers.feed_number("total", amount_type), amount_type
        ).alias("main_value"),
        numbers.upload_number("total", amount_type).alias("upload_value"),
        numbers.archive_number("total", amount_type).alias("archive_value"),
        numbers.limit_number("total", amount_type).alias("limit_value"),
        numbers.percent_number("total", "decimal(18,2)").alias("percent_value"),
    )


def clean_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip spreadsheet formatting artifacts from card numbers using both the feed and upload rules."""
    return read(spark, data_dir, TURPAK_SALES).select(
        "ingest_seq",
        card_number("id_unit_code").alias("card_no"),
        identifier("id_unit_code").alias("identifier"),
    )


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each sale's vehicle group name for storage, comparison, matching and metadata."""
    return read(spark, data_dir, TURPAK_SALES).select(
        "ingest_seq",
        text.trim_to_null("group_name").alias("safe_text"),
        text.canonical_text("group_name").alias("canonical_text"),
        text.folded_text("group_name").alias("folded_text"),
        text.metadata_text("group_name").alias("metadata_text"),
    )


def classify_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each sale's fuel type using the feed, upload and archive rules."""
    return read(spark, data_dir, TURPAK_SALES).select(
        "ingest_seq",
        labels.feed_fuel_class("product_name").alias("main_class"),
        labels.upload_fuel_class("product_name").alias("upload_class"),
        labels.archive_fuel_class("product_name").alias("archive_class"),
    )


def clean_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each sale's start time and derive its archive timestamp and epoch seconds."""
    parsed_df = read(spark, data_dir, TURPAK_SALES).select(
        "ingest_seq",
        parse_time("sale_begin").alias("parsed_dt"),
        archive_time().alias("archive_dt"),
        reported_sale_time().isNull().alias("used_fallback"),
    )
    return parsed_df.withColumn(
        "epoch_seconds", to_epoch_seconds(col("archive_dt"), ARCHIVE_OFFSET)
    )
