"""Entry points for data quality checks and suggested repairs on the tables in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.queries import read_sales
from starmart.plans.star import Star
from starmart.quality import (
    labels,
    measures,
    profile,
    reconciliation,
    repairs,
    timeliness,
)
from starmart.sources.tables import read_table


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null counts, distinct counts, ranges and string lengths for every sale field."""
    return profile.column_profile(read_table(spark, data_dir, "sales_raw"))


def key_conflict_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find natural keys that map to multiple values and would cause join fan-out."""
    return profile.key_conflicts(read_table(spark, data_dir, "sales_raw"))


def rounding_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each file's revenue before and after rounding amounts to integers."""
    return measures.rounding_loss(read_table(spark, data_dir, "sheet_values"))


def measure_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales whose measures are inconsistent with each other."""
    return measures.inconsistent_measures(read_sales(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales priced far from their product's median."""
    return measures.price_outliers(read_sales(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the raw layer's ingestion lag per load month."""
    return timeliness.late_arrivals(read_table(spark, data_dir, "sales_raw"))


def retailer_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of two weeks or more in which a retailer reported no sales."""
    return timeliness.reporting_gaps(read_sales(spark, data_dir))


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sales, keeping the first occurrence of each with its occurrence count."""
    return repairs.without_repeats(
        read_table(spark, data_dir, "sales_raw").drop("loaded_at")
    )


def fill_missing_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a region for each sale that has a state but no region."""
    return repairs.missing_regions(read_sales(spark, data_dir))


def standardize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map labels that differ only in case, whitespace or Unicode form to a canonical spelling."""
    return labels.standard_labels(read_sales(spark, data_dir))


def product_typo_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster misspelled product names under their most frequent spelling."""
    return labels.product_typo_groups(read_sales(spark, data_dir))


def retailer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each retailer whose name or id changed to a single entity."""
    return labels.retailer_identities(read_sales(spark, data_dir))
