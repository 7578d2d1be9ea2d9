"""Entity resolution for label variants that would create duplicate dimension members."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    lower,
    min_by,
    struct,
    zeroifnull,
)

from starmart.functions.text import fold_label
from starmart.operators.components import connected_components
from starmart.operators.joins import lookup
from starmart.operators.spelling import find_one_edit_edges
from starmart.schema import LABEL_FIELDS
from starmart.scratch import checkpoint


def standard_labels(sales: DataFrame) -> DataFrame:
    """Map each label spelling to a canonical `standard`, ignoring case and whitespace."""
    label_counts = [
        _count_occurrences(
            sales.select("row_id", col(label).alias("spelling")), "spelling"
        )
        .filter("spelling IS NOT NULL")
        .withColumn("field", lit(label))
        for label in LABEL_FIELDS
    ]
    spellings = reduce(DataFrame.union, label_counts)
    normalized = checkpoint(spellings.withColumn("fold", fold_label(col("spelling"))))
    grouped = _with_canonical_spelling(
        normalized, ["field", "fold"], "spelling", "standard", "n_spellings"
    )
    return grouped.select("field", "spelling", "n_rows", "standard", "n_spellings")


def product_typo_groups(sales: DataFrame) -> DataFrame:
    """Cluster product names transitively by single-edit typos and assign each a `standard_name`.

    Matching is case-insensitive. Each lowercased name is a graph node, identified by the `row_id`
    of its first sale.
    """
    named = sales.filter("product IS NOT NULL").withColumnRenamed(
        "product", "product_name"
    )
    names = checkpoint(
        _count_occurrences(named, "product_name").withColumn(
            "lower", lower("product_name")
        )
    )
    nodes = checkpoint(names.groupBy("lower").agg(F.min("row_id").alias("node")))
    groups = _with_connected_component(
        nodes, find_one_edit_edges(nodes, "node", "lower")
    )
    members = checkpoint(
        lookup(names, groups, ["lower"], ["group"], spread_by="row_id")
    )
    grouped = _with_canonical_spelling(
        members, ["group"], "product_name", "standard_name", "group_size"
    )
    return grouped.select("product_name", "n_rows", "standard_name", "group_size")


def retailer_identities(sales: DataFrame) -> DataFrame:
    """Assign each `retailer_id` to a group of ids transitively connected by shared names.

    Each id is a graph node, identified by the `row_id` of its first sale. Ids that share a name
    link only to the first of them, so the edge count stays linear even for a very common name.
    """
    pairs = sales.filter("retailer_id IS NOT NULL").groupBy("retailer_id", "retailer")
    pairs = pairs.agg(
        F.min("row_id").alias("row_id"), F.sum("total_sales").alias("revenue")
    )
    pairs = checkpoint(pairs)
    ids = pairs.groupBy("retailer_id").agg(
        F.min("row_id").alias("node"), F.sum("revenue").alias("revenue")
    )
    named_pairs = pairs.filter("retailer IS NOT NULL")
    aliases = checkpoint(
        lookup(named_pairs, ids, ["retailer_id"], ["node"], spread_by="row_id")
    )
    names = aliases.groupBy("retailer").agg(F.min("node").alias("b"))
    edges = lookup(aliases, names, ["retailer"], spread_by="row_id").selectExpr(
        "node AS a", "b"
    )
    # Attribute each name to its first id to avoid double counting.
    name_counts = names.groupBy(col("b").alias("node")).agg(count("*").alias("n_owned"))
    members = checkpoint(
        _with_connected_component(ids.join(name_counts, "node", "left"), edges)
    )
    groups = members.groupBy("group").agg(
        F.min("retailer_id").alias("group_id"),
        count("*").alias("n_ids"),
        zeroifnull(F.sum("n_owned")).alias("n_names"),
        zeroifnull(F.sum("revenue")).alias("group_revenue"),
    )
    grouped = lookup(members, groups, ["group"], spread_by="node")
    return grouped.select(
        "retailer_id", "group_id", "n_ids", "n_names", "group_revenue"
    )


def _count_occurrences(sales: DataFrame, *keys: str) -> DataFrame:
    return sales.groupBy(*keys).agg(
        count("*").alias("n_rows"), F.min("row_id").alias("row_id")
    )


def _with_connected_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each distinct `node`'s component id as `group`. Isolated nodes use their own id."""
    joined = nodes.join(connected_components(edges).hint("merge"), "node", "left")
    return joined.withColumn("group", coalesce("component", "node")).drop("component")


def _with_canonical_spelling(
    df: DataFrame, keys: list[str], spelling_col: str, canonical_col: str, size_col: str
) -> DataFrame:
    """Add each group's size and most frequent spelling, breaking ties by lowest `row_id`."""
    most_frequent = min_by(spelling_col, struct(-col("n_rows"), "row_id"))
    groups = df.groupBy(*keys).agg(
        most_frequent.alias(canonical_col), count("*").alias(size_col)
    )
    return lookup(df, groups, keys, spread_by="row_id")
