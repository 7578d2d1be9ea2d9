"""The star schema: six dimensions and one fact table, built from cleaned sales.

Surrogate keys are assigned in order of first appearance (lowest `row_id`). Labels are compared
exactly, and null is a regular dimension member, so surrogate keys in the fact table are never null.

Given a `stored` release, the builders return only the members missing from its dimensions, with
keys that continue the existing sequence. Full and incremental loads therefore share the same code.
"""

from collections.abc import Sequence
from dataclasses import dataclass, fields
from functools import reduce
from typing import Literal, NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, isnull, lit, min_by, struct

from starmart.operators.distinct import distinct_rows, keep_first
from starmart.operators.joins import (
    find_missing_members,
    lookup,
    lookup_all,
    sparse_lookup,
)
from starmart.operators.numbering import (
    RangeBlocks,
    add_sequential_id,
    add_surrogate_key,
)
from starmart.plans.cleaning import (
    clean_sales_with_sort_keys,
    get_source_sort_keys,
    clean_sales_in_source_order,
)
from starmart.schema import CLEAN_FIELDS, FACT, LOCATION_FIELDS, PROCESSED, STAR_TYPES
from starmart.scratch import measure
from starmart.session import run_concurrently
from starmart.sources.warehouse import Release

# How cities and sales join to states. "path" joins on both region and state. "name" joins on state
# name only, so rows for a state that appears in several regions fan out to one per region.
MatchMode = Literal["path", "name"]
_PARENT_JOIN_KEYS = {"path": ("region", "state"), "name": ("state",)}

# The columns that uniquely identify the members of each dimension.
_NATURAL_KEYS = (
    ("retailer_id", "retailer"),
    LOCATION_FIELDS,
    ("product",),
    ("sales_method",),
)


class Geography(NamedTuple):
    """The region, state and city hierarchy. Each member references its parent by foreign key."""

    region: DataFrame
    state: DataFrame
    city: DataFrame

    def state_paths(self) -> DataFrame:
        """Join states to regions, returning the `region` and `state` labels and both keys."""
        joined = self.state.join(self.region, "region_id")
        return joined.withColumnsRenamed(
            {"region_name": "region", "state_name": "state"}
        )

    def city_paths(self) -> DataFrame:
        """Join cities to states and regions, returning the keys and labels named as in sales."""
        joined = self.city.join(self.state_paths(), "state_id")
        return joined.withColumnRenamed("city_name", "city")

    def places(self, match: MatchMode) -> tuple[DataFrame, list[str]]:
        """Return a lookup table of region, state and city ids, and the keys to join sales on."""
        join_keys = [*_PARENT_JOIN_KEYS[match], "city"]
        return (
            self.city_paths().select(*join_keys, "region_id", "state_id", "city_id"),
            join_keys,
        )


@dataclass(frozen=True)
class Dimensions:
    """The six dimension tables."""

    retailer: DataFrame
    region: DataFrame
    state: DataFrame
    city: DataFrame
    product: DataFrame
    sales_method: DataFrame

    @classmethod
    def published(cls, release: Release) -> Self:
        """Load the tables from the processed layer."""
        return cls(
            *(release.table(f"{PROCESSED}.{table.name}") for table in fields(cls))
        )

    @property
    def geography(self) -> Geography:
        """The region, state and city tables."""
        return Geography(self.region, self.state, self.city)

    def tables(self) -> dict[str, DataFrame]:
        """Return the tables keyed by their processed-layer names, parents before children."""
        return {f"{PROCESSED}.{name}": table for name, table in vars(self).items()}


@dataclass(frozen=True)
class Star(Dimensions):
    """The dimensions and their fact table."""

    sales_transaction: DataFrame


def dim_retailer(sales: DataFrame, stored: Release | None = None) -> DataFrame:
    """Return distinct retailer (id, name) pairs. Ids may repeat, so joining on id can fan out."""
    retailers = sales.selectExpr("retailer_id", "retailer AS retailer_name").distinct()
    if stored is None:
        return retailers
    return find_missing_members(
        retailers, stored.table(f"{PROCESSED}.retailer"), retailers.columns
    )


def dim_region(sales: DataFrame, stored: Release | None = None) -> DataFrame:
    """Build the region dimension, with one row per region."""
    members = distinct_rows(sales, ["region"], "row_id").withColumnRenamed(
        "region", "region_name"
    )
    return _assign_dimension_keys("region", members, ["region_name"], stored)


def dim_state(
    sales: DataFrame, region: DataFrame, stored: Release | None = None
) -> DataFrame:
    """Build the state dimension, with one row per state name and parent `region_id`."""
    members = distinct_rows(sales, ["region", "state"], "row_id")
    members = members.join(region, expr("region <=> region_name"))
    members = members.withColumnRenamed("state", "state_name")
    return _assign_dimension_keys("state", members, ["state_name", "region_id"], stored)


def dim_city(
    sales: DataFrame,
    state: DataFrame,
    region: DataFrame,
    match: MatchMode = "path",
    stored: Release | None = None,
) -> DataFrame:
    """Build the city dimension: one row per city and state, so same-named cities stay distinct."""
    members = distinct_rows(sales, [*_PARENT_JOIN_KEYS[match], "city"], "row_id")
    join_condition = "state <=> state_name"
    if match == "path":
        regions = region.withColumnRenamed("region_id", "own_region_id")
        members = members.join(regions, expr("region <=> region_name"))
        join_condition += " AND own_region_id = region_id"
    members = members.join(state, expr(join_condition))
    members = members.withColumnRenamed("city", "city_name")
    return _assign_dimension_keys(
        "city", members, ["city_name", "state_id"], stored, ties=["state_id"]
    )


def dim_product(sales: DataFrame, stored: Release | None = None) -> DataFrame:
    """Build the product dimension with first-sale prices, which must not be used for revenue."""
    prices = sales.selectExpr("product AS product_name", "price_per_unit", "row_id")
    members = keep_first(prices, ["product_name"], "row_id")
    return _assign_dimension_keys("product", members, ["product_name"], stored)


def dim_sales_method(sales: DataFrame, stored: Release | None = None) -> DataFrame:
    """Build the sales method dimension, with one row per method."""
    methods = sales.selectExpr("sales_method AS method_name", "row_id")
    members = distinct_rows(methods, ["method_name"], "row_id")
    return _assign_dimension_keys("sales_method", members, ["method_name"], stored)


def _assign_dimension_keys(
    table: str,
    members: DataFrame,
    natural_key: Sequence[str],
    stored: Release | None,
    ties: Sequence[str] = (),
) -> DataFrame:
    key_column, max_id = f"{table}_id", 0
    if stored is not None:
        name = f"{PROCESSED}.{table}"
        # Surrogate keys are contiguous, so a dimension's row count is its highest key.
        members = find_missing_members(members, stored.table(name), natural_key)
        max_id = stored.n_rows(name)
    return add_surrogate_key(
        members, key_column, ["row_id", *ties], after=max_id
    ).select(*STAR_TYPES[table])


def get_first_sale_per_location(sales: DataFrame) -> DataFrame:
    """Return the first sale per location, which is enough to build every geography dimension."""
    return measure(distinct_rows(sales, LOCATION_FIELDS, "row_id")).frame


def get_dimension_source_rows(sales: DataFrame) -> DataFrame:
    """Return the sales needed to build the dimensions, with `row_id` in source order.

    Expects the output of `clean_sales_with_sort_keys`. If files have been resent, restoring source
    order requires a sort, so only the first sale of each dimension member is included.
    """
    if "stands_at" not in sales.columns:
        return sales

    def get_first_row_ids(natural_key: Sequence[str]) -> DataFrame:
        grouped = sales.groupBy(*natural_key, "stands_at", isnull("row_id"))
        candidates = grouped.agg(F.min("row_id").alias("row_id"))
        first_row_id = min_by(
            "row_id", struct(*get_source_sort_keys(candidates))
        ).alias("row_id")
        return candidates.groupBy(*natural_key).agg(first_row_id).select("row_id")

    row_ids = reduce(DataFrame.union, map(get_first_row_ids, _NATURAL_KEYS))
    return clean_sales_in_source_order(
        measure(sparse_lookup(sales, row_ids, "row_id", "left_semi")).frame
    )


def build_geography(
    sales: DataFrame, match: MatchMode = "path", stored: Release | None = None
) -> Geography:
    """Build the region, state and city dimensions from one scan of the sales, parents first."""

    def union_with_stored(table: str, new_members: DataFrame) -> DataFrame:
        return (
            new_members
            if stored is None
            else stored.table(f"{PROCESSED}.{table}").unionByName(new_members)
        )

    locations = get_first_sale_per_location(sales)
    region = dim_region(locations, stored)
    all_regions = union_with_stored("region", region)
    state = dim_state(locations, all_regions, stored)
    city = dim_city(
        locations, union_with_stored("state", state), all_regions, match, stored
    )
    return Geography(region, state, city)


def build_dimensions(
    sales: DataFrame, match: MatchMode = "path", stored: Release | None = None
) -> Dimensions:
    """Build all six dimensions. Each scan prunes unused columns and aggregates before the shuffle."""
    retailer, geography, product, method = run_concurrently(
        sales.sparkSession,
        [
            lambda: dim_retailer(sales, stored),
            lambda: build_geography(sales, match, stored),
            lambda: dim_product(sales, stored),
            lambda: dim_sales_method(sales, stored),
        ],
    )
    return Dimensions(retailer, *geography, product, method)


def join_dimension_keys(
    sales: DataFrame, dims: Dimensions, match: MatchMode = "path"
) -> DataFrame:
    """Join the geography, sales method and product keys onto the sales.

    Product is the only dimension that may be too large to broadcast. It is joined last, so that the
    other labels are replaced by keys before any shuffle.
    """
    lookups = [
        dims.geography.places(match),
        (dims.sales_method, {"sales_method": "method_name"}),
        (dims.product.drop("price_per_unit"), {"product": "product_name"}),
    ]
    return lookup_all(sales, lookups, spread_by="row_id")


def compute_transaction_blocks(
    sales: DataFrame, match: MatchMode = "path"
) -> RangeBlocks:
    """Compute the `RangeBlocks` for numbering fact rows from the sales, without any dimension."""
    if match == "name":
        states = sales.select("region", "state").distinct()
        sales = lookup(sales, states, ["state"], [], spread_by="row_id")
    return RangeBlocks.of(sales, *get_source_sort_keys(sales))


def fact_sales(
    sales: DataFrame,
    dims: Dimensions,
    match: MatchMode = "path",
    after: int = 0,
    blocks: RangeBlocks | None = None,
) -> DataFrame:
    """Build fact rows with their source row ids and a `transaction_id` starting at `after` + 1.

    Transaction ids are contiguous and follow source order. Measures are copied, never recomputed,
    and duplicate sales are kept. Pass precomputed `blocks` so that the rows can be counted while
    the dimensions are being built.
    """
    sort_keys = (
        [*get_source_sort_keys(sales), "state_id"]
        if match == "name"
        else get_source_sort_keys(sales)
    )
    with_keys = join_dimension_keys(sales, dims, match)
    blocks = blocks or compute_transaction_blocks(sales, match)
    facts = add_sequential_id(with_keys, "transaction_id", sort_keys, after, blocks)
    return facts.select(
        *sales.drop("stands_at", *CLEAN_FIELDS).columns, *STAR_TYPES[FACT]
    )


def build_star(raw: DataFrame, match: MatchMode = "path") -> Star:
    """Build all seven tables from a raw table whose unique `row_id` defines the source order."""
    sales = clean_sales_with_sort_keys(raw)
    dims, blocks = run_concurrently(
        raw.sparkSession,
        [
            lambda: build_dimensions(get_dimension_source_rows(sales), match),
            lambda: compute_transaction_blocks(sales, match),
        ],
    )
    facts = fact_sales(sales, dims, match, blocks=blocks)
    return Star(**vars(dims), sales_transaction=facts.select(*STAR_TYPES[FACT]))


def look_up_keys(sales: DataFrame, dims: Dimensions) -> DataFrame:
    """Add any existing dimension keys and a `retailer_known` flag to the sales.

    Geography is joined one level at a time, so a sale in a new city still gets its state's key.
    """
    known_retailers = dims.retailer.withColumn("retailer_known", lit(True))
    lookups = [
        (dims.region, {"region": "region_name"}),
        (dims.state, {"state": "state_name", "region_id": "region_id"}),
        (dims.city, {"city": "city_name", "state_id": "state_id"}),
        (dims.sales_method, {"sales_method": "method_name"}),
        (dims.product.drop("price_per_unit"), {"product": "product_name"}),
        (known_retailers, {"retailer_id": "retailer_id", "retailer": "retailer_name"}),
    ]
    return lookup_all(sales, lookups, spread_by="row_id").fillna(
        {"retailer_known": False}
    )


def with_labels(
    facts: DataFrame, dims: Dimensions, census: DataFrame | None = None
) -> DataFrame:
    """Join the dimension labels and the product's `first_price` onto the facts by surrogate key."""
    locations = dims.city.join(dims.state, "state_id").select(
        "city_id", "city_name", "state_name"
    )
    lookups = [
        (
            dims.product.withColumnRenamed("price_per_unit", "first_price"),
            ["product_id"],
        ),
        (locations, ["city_id"]),
        (dims.region, ["region_id"]),
        (dims.sales_method, ["sales_method_id"]),
    ]
    return lookup_all(facts, lookups, spread_by="transaction_id", census=census)


def denormalize_facts(star: Star, lineage: DataFrame | None = None) -> DataFrame:
    """Replace the facts' surrogate keys with labels and add the number of names per retailer id.

    `lineage` provides extra columns per `transaction_id`. It is joined before the labels widen the
    rows. It is never broadcast: it has as many rows as the fact table, however small it is on disk.
    """
    facts = star.sales_transaction
    leading_columns = ["transaction_id"]
    if lineage is not None:
        facts = facts.join(lineage.hint("merge"), "transaction_id")
        leading_columns = lineage.columns
    name_counts = star.retailer.groupBy("retailer_id").agg(
        count("*").alias("n_retailer_names")
    )
    facts = with_labels(facts, star, census=star.sales_transaction)
    return lookup(
        facts, name_counts, ["retailer_id"], spread_by="transaction_id"
    ).select(
        *(*leading_columns, "retailer_id", "n_retailer_names", "invoice_date"),
        *(
            "region_name",
            "state_name",
            "city_name",
            "product_name",
            "first_price",
            "method_name",
        ),
        *("units_sold", "total_sales", "operating_profit", "operating_margin"),
    )
