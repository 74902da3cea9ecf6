"""Convert raw change records to the common JSON envelope format."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    date_format,
    explode,
    inline,
    lit,
    map_values,
    struct,
    to_json,
    when,
)

from orderwake.functions.json_text import (
    encode,
    json_member,
    extract_members,
    build_json_object,
)
from orderwake.functions.json_tree import flatten_json_tree
from orderwake.functions.json_values import ANY_OBJECT, ANY_VALUE, as_bigint, as_text
from orderwake.functions.tags import (
    normalize_tagged_date,
    tag_kind,
    unwrap_tagged_values,
)
from orderwake.functions.text import join_with_commas, join_sorted_keys
from orderwake.functions.times import ENVELOPE_TIME_FORMAT, Clock, clock_timestamp
from orderwake.operators.envelopes import (
    UPDATE_MEMBERS,
    order_fields,
    parse_envelopes,
    raw_order_schema,
)
from orderwake.operators.parsing import with_parsed_json
from orderwake.schemas import CHANGE, EMPTY_SCHEMA, OPERATIONS


class Namespace(NamedTuple):
    """The source database and collection to capture changes from."""

    database: str = "etl_db"
    collection: str = "orders"

    def holds_change(self) -> Column:
        """Return a predicate matching change records from this collection."""
        return (col("ns.db") == self.database) & (col("ns.coll") == self.collection)


def filter_changes(
    changes: DataFrame, namespace: Namespace, operations: tuple[str, ...] = OPERATIONS
) -> DataFrame:
    """Filter change records by namespace and operation type."""
    return changes.filter(
        namespace.holds_change() & col("operation_type").isin(*operations)
    )


def normalize_changes(changes: DataFrame) -> DataFrame:
    """Unwrap tagged IDs and dates in `full_document` and `updated_fields`. Either becomes null if not a JSON object."""
    document = col("full_document")
    updated_fields = col("update_description.updated_fields")
    parsed = with_parsed_json(
        with_parsed_json(changes, document, _document=EMPTY_SCHEMA),
        updated_fields,
        _updated=EMPTY_SCHEMA,
    )
    normalized_updates = when(
        col("_updated").isNotNull(), unwrap_tagged_values(updated_fields)
    )
    return parsed.withColumns(
        {
            "full_document": when(
                col("_document").isNotNull(), unwrap_tagged_values(document)
            ),
            "update_description": col("update_description").withField(
                "updated_fields", normalized_updates
            ),
        }
    ).drop("_document", "_updated")


def extract_tagged_values(changes: DataFrame) -> DataFrame:
    """Return one row (`seq`, `path`, `kind`, `plain_text`) per value that `normalize_changes` converts."""
    json_by_root = create_map(
        lit("data"),
        "full_document",
        lit("updated_fields"),
        "update_description.updated_fields",
    )
    json_texts = changes.select(
        "seq", explode(json_by_root).alias("root", "text")
    ).dropna(subset="text")
    nodes = flatten_json_tree(
        col("object"), col("text"), lambda index: concat(lit("."), index.cast("string"))
    )
    tagged_nodes = (
        with_parsed_json(json_texts, col("text"), object=ANY_OBJECT)
        .select(
            "seq",
            "root",
            inline(F.filter(nodes, lambda node: tag_kind(node["members"]).isNotNull())),
        )
        .withColumn("kind", tag_kind(col("members")))
    )
    tagged_text = map_values("members")[0].cast("string")
    return tagged_nodes.select(
        "seq",
        concat_ws(".", "root", "path").alias("path"),
        "kind",
        when(col("kind") == "date", normalize_tagged_date(tagged_text))
        .otherwise(tagged_text)
        .alias("plain_text"),
    )


def build_envelope_columns(
    changes: DataFrame, clock: Clock, keep: Sequence[str] = ()
) -> DataFrame:
    """Select `seq` and the inputs to `envelope_json` from normalized changes. `cdc_timestamp` is the capture time."""
    return changes.select(
        "seq",
        *keep,
        col("operation_type").alias("operation"),
        clock_timestamp(clock).alias("cdc_timestamp"),
        col("ns.db").alias("database"),
        col("ns.coll").alias("collection"),
        col("document_key._id").alias("document_key"),
        col("full_document").alias("data"),
        "update_description.updated_fields",
        "update_description.removed_fields",
    )


def envelope_body() -> dict[str, Column]:
    """Return the JSON text of each operation-specific member, or null where the member does not apply.

    Inserts contain the full document, updates only the changed fields, and deletes a null document.
    """
    operation = col("operation")
    document = coalesce("data", lit("{}"))
    return {
        "data": when(operation == "insert", document).when(
            operation == "delete", "null"
        ),
        "updated_fields": when(
            operation == "update", coalesce("updated_fields", lit("{}"))
        ),
        "removed_fields": when(
            operation == "update", coalesce(to_json("removed_fields"), lit("[]"))
        ),
    }


def envelope_json(*leading_columns: str) -> Column:
    """Serialize the output of `build_envelope_columns` as a JSON envelope, with `leading_columns` first."""
    timestamp = date_format("cdc_timestamp", ENVELOPE_TIME_FORMAT).alias("timestamp")
    header = encode(
        struct(
            *leading_columns,
            "operation",
            timestamp,
            "database",
            "collection",
            "document_key",
        )
    )
    return build_json_object(
        extract_members(header),
        *[json_member(name, text) for name, text in envelope_body().items()],
    )


def to_messages(
    changes: DataFrame, clock: Clock, keep: Sequence[str] = ()
) -> DataFrame:
    """Build one message per normalized change, keyed by document so the broker preserves per-document ordering."""
    envelopes = build_envelope_columns(changes, clock, keep)
    return envelopes.select(
        "seq",
        *keep,
        col("document_key").alias("key"),
        envelope_json("seq").alias("payload"),
    )


def capture(
    changes: DataFrame, namespace: Namespace, clock: Clock, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one message (`seq`, the `keep` columns, `key`, `payload`) per insert, update or delete in the collection."""
    return to_messages(
        normalize_changes(filter_changes(changes, namespace)), clock, keep
    )


def parse_published_messages(messages: DataFrame) -> DataFrame:
    """Extract the header, key order fields and changed paths from each message, followed by its raw `payload`."""
    is_update = col("operation") == "update"
    return parse_envelopes(
        messages,
        seq=ANY_VALUE,
        data=raw_order_schema("order_id", "created_at"),
        **UPDATE_MEMBERS,
    ).select(
        as_bigint(col("seq")).alias("seq"),
        "operation",
        "document_key",
        *order_fields("order_id"),
        as_text(col("data.created_at")).alias("created_at"),
        when(is_update, join_sorted_keys(col("updated_fields"))).alias("updated_keys"),
        when(is_update, join_with_commas(col("removed_fields"))).alias("removed_keys"),
        "payload",
    )


def to_insert_changes(documents: DataFrame, namespace: Namespace) -> DataFrame:
    """Convert each ingested document to an insert change record. The result is already normalized."""
    return documents.select(
        lit("insert").alias("operation_type"),
        struct(
            lit(namespace.database).alias("db"), lit(namespace.collection).alias("coll")
        ).alias("ns"),
        struct(col("mongodb_id").alias("_id")).alias("document_key"),
        col("document").alias("full_document"),
    ).to(CHANGE)
