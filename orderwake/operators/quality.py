"""Data quality checks and reconciliation for the collection and the fact table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    least,
    lit,
    posexplode,
    struct,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructField

from orderwake.functions.arrays import array_sum
from orderwake.functions.sums import integer_sum
from orderwake.operators.quantiles import exact_quantiles
from orderwake.operators.skew import lookup_join
from orderwake.schemas import BIGINT, DOUBLE, FACT, TEXT, TIME
from orderwake.sources.scratch import materialize

EARLIEST_PLAUSIBLE_TIME = "2000-01-01"
DELIVERY_KEY = ["mongodb_id", "processed_at", "file_path"]


def reconcile(documents: DataFrame, facts: DataFrame) -> DataFrame:
    """Return a `verdict` for each order in the collection or the fact table, naming the first mismatch found."""
    source_totals = documents.select(
        "mongodb_id",
        "status",
        zeroifnull(array_size("order_items")).cast(BIGINT).alias("source_lines"),
        zeroifnull(array_sum(col("order_items.quantity"))).alias("source_quantity"),
    )
    # Wrap the status in a struct to make the comparison null-safe.
    status = struct("status")
    fact_totals = (
        facts.dropna(subset="mongodb_id")
        .groupBy("mongodb_id")
        .agg(
            count("*").alias("fact_lines"),
            integer_sum(zeroifnull("quantity")).alias("fact_quantity"),
            F.min(status).alias("least_status"),
            F.max(status).alias("greatest_status"),
        )
    )
    source_lines = col("source_lines")
    fact_lines = zeroifnull("fact_lines")
    verdict = (
        when(source_lines.isNull(), "not_in_source")
        .when((source_lines == 0) & (fact_lines == 0), "no_items")
        .when(fact_lines == 0, "missing_in_warehouse")
        .when(source_lines != fact_lines, "line_count_differs")
        .when(col("source_quantity") != col("fact_quantity"), "quantity_differs")
        .when(
            (col("least_status") != status) | (col("greatest_status") != status),
            "status_stale",
        )
        .otherwise("match")
    )
    joined = source_totals.join(fact_totals, "mongodb_id", "full")
    return joined.select(
        "mongodb_id",
        "source_lines",
        fact_lines.alias("fact_lines"),
        verdict.alias("verdict"),
    )


def find_amount_mismatches(documents: DataFrame) -> DataFrame:
    """Return orders whose amount is missing or differs from the sum of their items by a cent or more."""
    line_totals = transform(
        "order_items", lambda item: item["quantity"] * item["price"]
    )
    items_total = zeroifnull(array_sum(line_totals, "double"))
    comparison = documents.select(
        "mongodb_id",
        "order_id",
        "amount",
        F.round(items_total, 2).alias("items_total"),
        F.round(col("amount") - items_total, 2).alias("difference"),
        zeroifnull(array_size(F.filter(line_totals, isnull)))
        .cast(BIGINT)
        .alias("unpriced_items"),
    )
    return comparison.filter(~col("difference").eqNullSafe(0))


def find_duplicate_order_ids(documents: DataFrame) -> DataFrame:
    """Return order ids used by multiple documents: `resubmitted` if their content matches, otherwise `conflict`.

    Duplicates are found from `order_id` alone first, so item arrays are shuffled only for the affected documents.
    """
    duplicate_ids = (
        documents.groupBy("order_id")
        .agg(count("order_id").alias("holders"))
        .filter(col("holders") > 1)
    )
    content = struct("user_id", "amount", "order_items")
    earliest_document = F.min(
        struct(col("created_at").isNull(), "created_at", "mongodb_id")
    )
    return (
        documents.join(materialize(duplicate_ids), "order_id", "left_semi")
        .groupBy("order_id")
        .agg(
            count("*").alias("documents"),
            count_distinct("user_id").alias("users"),
            earliest_document["mongodb_id"].alias("first_mongodb_id"),
            when(F.min(content) == F.max(content), "resubmitted")
            .otherwise("conflict")
            .alias("kind"),
        )
    )


def profile(facts: DataFrame) -> DataFrame:
    """Compute row, null, exact distinct and suspect value counts for each fact column in a single scan."""
    value_columns = {BIGINT: "whole", DOUBLE: "real", TEXT: "text", TIME: "time"}

    def build_unpivot_struct(position: int, field: StructField) -> Column:
        values = {
            name: lit(None).cast(data_type) for data_type, name in value_columns.items()
        }
        values |= {
            value_columns[field.dataType]: col(field.name),
            "position": lit(position),
            "suspect": _is_suspect(field),
        }
        return struct(*[value.alias(name) for name, value in values.items()])

    value_counts = (
        facts.select(
            inline(
                array(
                    *[
                        build_unpivot_struct(position, field)
                        for position, field in enumerate(FACT)
                    ]
                )
            )
        )
        .groupBy("position", *value_columns.values())
        .agg(count("*").alias("rows"), count_if("suspect").alias("suspects"))
    )
    is_null = least(*map(isnull, value_columns.values()))
    column_stats = value_counts.groupBy("position").agg(
        F.sum("rows").alias("row_count"),
        F.sum(when(is_null, col("rows"))).alias("null_count"),
        count_if(~is_null).alias("distinct_count"),
        F.sum("suspects").alias("suspect_count"),
    )
    columns = facts.sparkSession.range(1).select(
        posexplode(lit(FACT.names)).alias("position", "column_name")
    )
    return columns.join(column_stats, "position", "left").drop("position").fillna(0)


def find_price_outliers(facts: DataFrame, factor: float = 10) -> DataFrame:
    """Return line items priced more than `factor` times above or below their product's exact median."""
    price = col("price")
    median = col("median_price")
    priced_items = facts.filter(col("product_id").isNotNull() & (price > 0))
    medians = exact_quantiles(
        priced_items, ["product_id"], "price", median_price=50
    ).select("product_id", "median_price")
    return (
        priced_items.join(materialize(medians), "product_id")
        .filter((price > factor * median) | (price * factor < median))
        .select("mongodb_id", "order_id", "product_id", "price", "median_price")
    )


def deduplicate_deliveries(facts: DataFrame) -> DataFrame:
    """Keep only the first delivery of each order: the earliest batch, with ties broken by lowest file path.

    Identical rows within that delivery are kept, since an order can contain the same item twice. The anti join
    uses only the redeliveries, which are usually few enough to avoid shuffling the fact table.
    """
    deliveries = facts.select(*DELIVERY_KEY).dropna(subset="mongodb_id").distinct()
    duplicate_ids = (
        deliveries.groupBy("mongodb_id")
        .agg(
            F.min(struct(*DELIVERY_KEY[1:])).alias("first"),
            count("*").alias("deliveries"),
        )
        .filter(col("deliveries") > 1)
    )
    redeliveries = lookup_join(deliveries, duplicate_ids, "mongodb_id").filter(
        struct(*DELIVERY_KEY[1:]) > col("first")
    )
    redeliveries = materialize(redeliveries.select(*DELIVERY_KEY))
    return facts.join(
        redeliveries,
        [facts[name].eqNullSafe(redeliveries[name]) for name in DELIVERY_KEY],
        "left_anti",
    )


def find_missing_documents(documents: DataFrame, facts: DataFrame) -> DataFrame:
    """Return stored orders that have no fact row. Only ids are shuffled to find them."""
    missing_ids = documents.select("mongodb_id").join(
        facts.select("mongodb_id").distinct(), "mongodb_id", "left_anti"
    )
    return documents.join(materialize(missing_ids), "mongodb_id", "left_semi")


def _is_suspect(field: StructField) -> Column:
    value = col(field.name)
    if field.dataType == TEXT:
        return (value == "") | value.startswith(" ") | value.endswith(" ")
    if field.dataType == TIME:
        return (value > col("processed_at")) | (
            value < lit(EARLIEST_PLAUSIBLE_TIME).cast(TIME)
        )
    return value <= 0
