"""Schemas for the source sales records and the warehouse tables built from them."""

# Sale fields in declared order, with their raw layer names and types.
# `operating_proft` matches the misspelling in the source template.
RAW_TYPES = {
    "retailer": "string",
    "retailer_id": "string",
    "invoice_date": "date",
    "region": "string",
    "state": "string",
    "city": "string",
    "product": "string",
    "price_per_unit": "int",
    "units_sold": "int",
    "total_sales": "int",
    "operating_proft": "int",
    "operating_margin": "double",
    "sales_method": "string",
}
RAW_FIELDS = tuple(RAW_TYPES)

# The template header for each sale field.
TEMPLATE_HEADERS = tuple(
    name.replace("_", " ").title().replace("Id", "ID").replace("Per", "per")
    for name in RAW_FIELDS
)

# Renames that fix the template's typo in workbook headers and raw column names.
HEADER_RENAMES = {"Operating Proft": "operating_profit"}
COLUMN_RENAMES = {**HEADER_RENAMES, "operating_proft": "operating_profit"}

CLEAN_TYPES = {
    COLUMN_RENAMES.get(name, name): dtype for name, dtype in RAW_TYPES.items()
}
CLEAN_FIELDS = tuple(CLEAN_TYPES)

LABEL_FIELDS = ("retailer", "region", "state", "city", "product", "sales_method")
AMOUNT_FIELDS = ("price_per_unit", "units_sold", "total_sales", "operating_proft")
LOCATION_FIELDS = ("region", "state", "city")

# Cell strings treated as null. They are matched exactly, before any trimming.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Schemas of the processed tables, in dependency order (parents first).
FACT = "sales_transaction"
STAR_TYPES = {
    "retailer": {"retailer_id": "string", "retailer_name": "string"},
    "region": {"region_name": "string", "region_id": "int"},
    "state": {"state_name": "string", "region_id": "int", "state_id": "int"},
    "city": {"city_name": "string", "state_id": "int", "city_id": "int"},
    "product": {"product_name": "string", "price_per_unit": "int", "product_id": "int"},
    "sales_method": {"method_name": "string", "sales_method_id": "int"},
    FACT: {
        "transaction_id": "bigint",
        "retailer_id": "string",
        "invoice_date": "date",
        "city_id": "int",
        "product_id": "int",
        "units_sold": "int",
        "total_sales": "int",
        "operating_profit": "int",
        "operating_margin": "double",
        "sales_method_id": "int",
        "region_id": "int",
    },
}

# Warehouse locations of the raw sales and the star schema.
RAW_TABLE = "raw.sales_raw"
PROCESSED = "processed"
FACT_TABLE = f"{PROCESSED}.{FACT}"

# Ingestion log for the raw table: workbooks discovered during or since the last full load.
WORKBOOK_LEDGER = "raw.workbooks"

# Tables that persist across loads: each workbook path's permanent number, each resent file's
# current version, all valid edits, and the before-image of every updated or deleted row.
FILE_NUMBERS = "raw.file_numbers"
FILE_VERSIONS = "raw.file_versions"
EDIT_LOG = "raw.sale_edits"
SUPERSEDED_SALES = "raw.superseded_sales"

# Row id range reserved for rows from resent files. Feeds must not use it.
FIRST_RESENT_ID = 9_100_000_000_000_000_000
LAST_RESENT_ID = 9_200_000_000_000_000_000

# Bookmark for the raw table snapshot that the published star schema reflects.
STAR_RAW_BOOKMARK = "bookmarks.raw_in_star"

# Maps each fact row appended since the last transform to its source raw row.
FACT_LINEAGE_TABLE = "audit.appended_transactions"

# A sale is late if it is loaded more than this many days after its invoice date.
LATE_AFTER_DAYS = 3
