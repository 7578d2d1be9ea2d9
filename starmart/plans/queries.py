"""Batch jobs over the tables in `data_dir`.

Jobs that write data run against a new scratch warehouse and return the stored result, so the
input is never modified.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from starmart.plans import corrections, incremental, resent, star
from starmart.plans.analysts import AnalystSession
from starmart.plans.cleaning import clean_sales, publish_cleaned, with_transaction_ids
from starmart.plans.cycle import apply_changes
from starmart.plans.repair import REPAIRED_SALES, repair_and_publish
from starmart.plans.star import Star
from starmart.schema import FACT_TABLE, FILE_VERSIONS, RAW_FIELDS, RAW_TABLE
from starmart.sources.jdbc import Database, read_jdbc
from starmart.sources.tables import read_table, table_path
from starmart.sources.warehouse import Warehouse
from starmart.sources.workbooks import read_archived_files

# Example analyst query: sales method performance by state and year.
METHODS_BY_STATE_AND_YEAR = """
    SELECT region_name, state_name, method_name, year(invoice_date) AS year,
           count(*) AS n_orders, sum(total_sales) AS revenue, sum(operating_profit) AS profit
    FROM sales_transaction
    JOIN region USING (region_id)
    JOIN city USING (city_id)
    JOIN state USING (state_id)
    JOIN sales_method USING (sales_method_id)
    GROUP BY ALL
"""


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the raw sales in `data_dir`."""
    return clean_sales(read_table(spark, data_dir, "sales_raw"))


def raw_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse that references the raw table in `data_dir` without copying it."""
    warehouse = Warehouse.scratch(spark)
    with warehouse.draft() as draft:
        draft.adopt(RAW_TABLE, table_path(data_dir, "sales_raw"))
    return warehouse


def sales_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the flat table of cleaned sales."""
    return publish_cleaned(raw_warehouse(spark, data_dir))


def dim_retailer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the retailer dimension from distinct (id, name) pairs."""
    return star.dim_retailer(read_sales(spark, data_dir))


def dim_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the region dimension, with keys in order of first appearance."""
    return star.dim_region(read_sales(spark, data_dir))


def dim_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the state dimension, with a foreign key to region."""
    locations = star.get_first_sale_per_location(read_sales(spark, data_dir))
    return star.dim_state(locations, star.dim_region(locations))


def dim_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the city dimension, matching parent states on both region and state name."""
    return star.build_geography(read_sales(spark, data_dir)).city


def dim_city_by_state_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the city dimension, linking each city to every state that matches its state name."""
    return star.build_geography(read_sales(spark, data_dir), match="name").city


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension, with the price from each product's first sale."""
    return star.dim_product(read_sales(spark, data_dir))


def dim_sales_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales method dimension, with keys in order of first appearance."""
    return star.dim_sales_method(read_sales(spark, data_dir))


def fact_sales_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table, with one row per sale."""
    return star.build_star(read_table(spark, data_dir, "sales_raw")).sales_transaction


def fact_by_state_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table by state name, so each sale fans out to every region of its state."""
    return star.build_star(
        read_table(spark, data_dir, "sales_raw"), "name"
    ).sales_transaction


def incoming_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the existing dimension keys for each incoming sale, with null for new members."""
    dims = star.build_dimensions(read_sales(spark, data_dir))
    return incremental.look_up_existing_keys(
        read_table(spark, data_dir, "sales_incoming"), dims
    )


def product_dim_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add new products from the incoming sales and return the stored product dimension."""
    warehouse = raw_warehouse(spark, data_dir)
    with warehouse.draft() as initial_draft:
        initial_draft.replace(incremental.PRODUCT_TABLE, dim_product(spark, data_dir))
    with warehouse.draft() as draft:
        new_sales = incremental.filter_new_sales(
            draft, read_table(spark, data_dir, "sales_incoming")
        )
        incremental.extend_products(draft, clean_sales(new_sales))
    is_new = col("product_id") > initial_draft.rows_written[incremental.PRODUCT_TABLE]
    return warehouse.table(incremental.PRODUCT_TABLE).withColumn("is_new", is_new)


def geography_dim_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add new locations from the incoming sales and return all cities with state and region."""
    tables = incremental.GEOGRAPHY_TABLES
    warehouse = raw_warehouse(spark, data_dir)
    with warehouse.draft() as initial_draft:
        initial_geography = star.build_geography(read_sales(spark, data_dir))
        initial_draft.replace_all(dict(zip(tables, initial_geography, strict=True)))
    with warehouse.draft() as draft:
        new_sales = incremental.filter_new_sales(
            draft, read_table(spark, data_dir, "sales_incoming")
        )
        incremental.extend_geography(draft, clean_sales(new_sales))
    n_regions, n_states, n_cities = (
        initial_draft.rows_written[table] for table in tables
    )
    new_levels_sql = f"int(region_id > {n_regions}) + int(state_id > {n_states}) + int(city_id > {n_cities})"
    geography = star.Geography(*map(warehouse.current().table, tables))
    return geography.city_paths().selectExpr(
        "city_id",
        "city AS city_name",
        "state_id",
        "state AS state_name",
        "region_id",
        "region AS region_name",
        f"{new_levels_sql} AS new_levels",
    )


def resent_file_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace resent files in the raw table and return the totals for each source file."""
    warehouse = raw_warehouse(spark, data_dir)
    with warehouse.draft() as draft:
        resent.replace_resent_files(draft, read_table(spark, data_dir, "sales_resent"))
    release = warehouse.current()
    by_file = release.table(RAW_TABLE).groupBy("src_file")
    totals = by_file.agg(
        count("*").alias("n_rows"),
        F.sum("units_sold").alias("units"),
        F.sum("total_sales").alias("revenue"),
    )
    versioned = totals.join(release.table(FILE_VERSIONS), "src_file", "left")
    return versioned.select("src_file", "version_no", "n_rows", "units", "revenue")


def resent_file_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales that each resent file adds or removes."""
    raw = read_table(spark, data_dir, "sales_raw")
    return resent.diff_resent_files(raw, read_table(spark, data_dir, "sales_resent"))


def corrections_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the corrections into the raw table and return the stored result."""
    warehouse = raw_warehouse(spark, data_dir)
    with warehouse.draft() as draft:
        corrections.apply_corrections(
            draft, read_table(spark, data_dir, "sale_corrections")
        )
    return warehouse.table(RAW_TABLE).select("row_id", "change_id", *RAW_FIELDS)


def sale_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history table and return every version of every sale."""
    with raw_warehouse(spark, data_dir).draft() as draft:
        history = corrections.store_history(
            draft, read_table(spark, data_dir, "sale_corrections")
        )
    output_fields = "invoice_date", "units_sold", "total_sales"
    return history.drop(*(name for name in RAW_FIELDS if name not in output_fields))


def monthly_revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate the stored monthly revenue for the corrections and return the change per month."""
    edits = read_table(spark, data_dir, "sale_corrections")
    with raw_warehouse(spark, data_dir).draft() as draft:
        return corrections.restate_monthly_revenue(draft, edits)


def refresh_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimension members whose keys a full refresh would change after the corrections."""
    raw = read_table(spark, data_dir, "sales_raw")
    return corrections.key_drift_after(
        raw, read_table(spark, data_dir, "sale_corrections")
    )


def sales_repair_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the repaired sales and return the facts with source row id, copy and repair counts."""
    warehouse = raw_warehouse(spark, data_dir)
    published = repair_and_publish(warehouse)
    count_columns = "n_copies", "n_repaired"
    lineage = with_transaction_ids(
        warehouse.table(REPAIRED_SALES).select("row_id", *count_columns)
    )
    facts = star.denormalize_facts(published, lineage)
    return facts.select(*facts.drop(*count_columns).columns, *count_columns)
