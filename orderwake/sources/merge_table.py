"""A merge-on-read table that applies changes without rewriting unchanged rows."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit
from pyspark.sql.types import StructType

from orderwake.operators.lookups import (
    bloom_bitmask_sql,
    bloom_word_index_sql,
    filter_by_keys,
    bloom_join_condition_sql,
    filter_by_key_range,
)
from orderwake.schemas import BIGINT, TEXT, build_struct
from orderwake.sources.scratch import materialize
from orderwake.sources.tables import Table

# The table is compacted once it exceeds this many merges, which bounds the tombstones that readers have to apply.
MAX_MERGES = 200

_METADATA_SCHEMA = build_struct(entry=TEXT, write_no=BIGINT, applied_offset=BIGINT)
_MERGE_LABEL_PREFIX = "merge-"


class MergeTable(Table):
    """A table whose writes also store tombstones (retractions) for replaced `key` values and applied message offsets.

    These metadata entries are stored in the write's own files, so they commit atomically with its rows. Readers
    exclude rows whose key has a tombstone from a later write. All messages must come from a single topic.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: str,
        origin: str | None = None,
    ):
        super().__init__(spark, path, build_struct(schema, _METADATA_SCHEMA), origin)
        self.key = key

    @property
    def columns(self) -> list[str]:
        """The column names exposed to readers, excluding metadata columns."""
        return [
            name for name in self.schema.names if name not in _METADATA_SCHEMA.names
        ]

    def read(self) -> DataFrame:
        return self.spark.sql(
            self._current_rows("{entries}", "{written}", self.columns), **self._stored()
        )

    def split(
        self, keys_df: DataFrame, columns: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Return `columns` of the rows that a merge on the distinct keys in `keys_df` would replace, and of the rest.

        One scan materializes the rows that pass a Bloom filter on the keys and tombstones. These candidates include
        every row that would be replaced. The remaining rows need one more scan, but no shuffle.
        """
        sources = self._stored()
        merge_keys_df = keys_df.toDF("_key").withColumn("_replaced", lit(True))
        # Union the keys into the entries, as SQL cannot reference a DataFrame from another session, such as a stream's.
        entries_df = sources["entries"].unionByName(
            merge_keys_df.withColumn("entry", lit("upcoming")), allowMissingColumns=True
        )
        write_no = len(self.current_batches()) + 1
        pending_sql = f"SELECT _key AS {self.key}, {write_no} AS write_no FROM {{entries}} stored WHERE _replaced"
        queries = self._current_parts(
            "{entries}", "{written}", self.columns, pending_sql
        )
        unaffected_df, candidates_df = (
            self.spark.sql(query, entries=entries_df, written=sources["written"])
            for query in queries
        )
        flagged_df = candidates_df.join(
            merge_keys_df, col(self.key).eqNullSafe(col("_key")), "left"
        )
        flagged_df = materialize(flagged_df.select(*columns, "_replaced"))
        false_positives_df = flagged_df.filter(isnull("_replaced")).select(*columns)
        return flagged_df.filter("_replaced").select(*columns), unaffected_df.select(
            *columns
        ).union(false_positives_df)

    def read_batch(self, label: str) -> DataFrame:
        return (
            super()
            .read_batch(label)
            .filter(col("entry").isNull())
            .drop(*_METADATA_SCHEMA.names)
        )

    def append(
        self, df: DataFrame, label: str | None = None, applied: DataFrame | None = None
    ) -> DataFrame:
        """Append like `Table.append`, and record the `msg_offset` values in `applied` as processed."""
        if applied is not None:
            offsets_df = (
                applied.select(col("msg_offset").alias("applied_offset"))
                .dropna()
                .distinct()
            )
            df = df.unionByName(
                offsets_df.withColumn("entry", lit("message")), allowMissingColumns=True
            )
        return super().append(
            df.withColumn("write_no", lit(len(self.current_batches()) + 1)), label
        )

    def merge(
        self,
        df: DataFrame,
        keys_df: DataFrame,
        label: str | None = None,
        applied: DataFrame | None = None,
    ):
        """Replace all rows whose key is in the single-column `keys_df` with `df`. Otherwise behaves like `append`."""
        tombstones_df = (
            keys_df.toDF(self.key).distinct().withColumn("entry", lit("retraction"))
        )
        self.append(
            df.unionByName(tombstones_df, allowMissingColumns=True),
            f"{_MERGE_LABEL_PREFIX}{label or uuid4().hex}",
            applied,
        )
        if len(self.merges()) > MAX_MERGES:
            self.replace(self.read().hint("rebalance"), label)

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        """Overwrite the table with `df`, preserving the applied message offsets."""
        if self.current_batches():
            df = df.unionByName(
                self._applied().select("entry", "applied_offset"),
                allowMissingColumns=True,
            )
        super().replace(df, label)

    def merges(self) -> list[str]:
        """Return the labels of the merges since the last overwrite or compaction."""
        return [
            label.removeprefix(_MERGE_LABEL_PREFIX)
            for label in self.current_batches()
            if label.startswith(_MERGE_LABEL_PREFIX)
        ]

    def applied_among(self, messages_df: DataFrame) -> DataFrame:
        """Return the applied `msg_offset` values within the offset range of `messages_df`."""
        applied_df = self._applied().select(col("applied_offset").alias("msg_offset"))
        return (
            filter_by_key_range(applied_df, messages_df, "msg_offset")
            if self.current_batches()
            else applied_df
        )

    def unapplied(self, messages_df: DataFrame, repeatable: bool = False) -> DataFrame:
        """Return the messages not yet applied, identifying them by offset without reading the other payloads.

        Set `repeatable` if every read returns the same messages, as with a micro-batch; file sources always do.
        Other sources are pinned to their current offsets by a join, since a broker may add messages between reads.
        """
        repeatable = repeatable or bool(messages_df.inputFiles())
        applied_df = self.applied_among(messages_df)
        if repeatable and applied_df.isEmpty():
            return messages_df
        new_offsets_df = materialize(
            messages_df.select("msg_offset").join(applied_df, "msg_offset", "left_anti")
        )
        # If the new offset range contains no applied offsets, a range filter avoids joining the payloads.
        if repeatable and self.applied_among(new_offsets_df).isEmpty():
            return filter_by_key_range(messages_df, new_offsets_df, "msg_offset")
        return filter_by_keys(messages_df, new_offsets_df, "msg_offset")

    def _applied(self) -> DataFrame:
        return self._scan(self.folder.uri).filter(col("entry") == "message")

    def _stored(self) -> dict[str, DataFrame]:
        """Return all stored `entries`, and the `written` entries to scan for tombstones (the origin has none)."""
        if not (self._origin and self.merges()):
            return dict.fromkeys(("entries", "written"), super().read())
        # Each DataFrame lists the folder separately, so exclude any write committed between the two listings.
        in_snapshot = coalesce("write_no", lit(0)) <= len(self.current_batches())
        return {
            "entries": super().read().filter(in_snapshot),
            "written": self._scan(self.folder.uri).filter(in_snapshot),
        }

    def _current_rows(
        self, entries_table: str, written_table: str, columns: list[str]
    ) -> str:
        """Build SQL for the rows in `entries_table` that have no later tombstone in `written_table`."""
        return " UNION ALL ".join(
            self._current_parts(entries_table, written_table, columns)
        )

    def _current_parts(
        self,
        entries_table: str,
        written_table: str,
        columns: list[str],
        pending_sql: str | None = None,
    ) -> list[str]:
        """Build queries for the current rows that fail a Bloom filter on later tombstones, and for those that pass it.

        Only the second query joins the tombstones; the first needs no shuffle. `pending_sql` selects tombstones that
        are only added to the filter. With nothing to filter by, a single query selects all rows.
        """
        key = self.key
        word_index = bloom_word_index_sql(self.key)
        row_write_no = "coalesce(stored.write_no, 0)"
        select_body = (
            f"{', '.join(f'`{name}`' for name in columns)} FROM {entries_table} stored"
        )
        bloom_inputs = [pending_sql] if pending_sql else []
        tombstone_anti_join = ""
        if self.merges():
            tombstones_sql = f"SELECT {key}, write_no FROM {written_table} stored WHERE entry = 'retraction'"
            bloom_inputs.append(tombstones_sql)
            tombstone_anti_join = f"""
                LEFT ANTI JOIN ({tombstones_sql}) later ON later.{key} <=> stored.{key} AND later.write_no > {row_write_no}"""
        if not bloom_inputs:
            return [f"SELECT {select_body} WHERE entry IS NULL"]
        bloom_join = f"""(
                SELECT {word_index} AS word, bit_or({bloom_bitmask_sql(key)}) AS bits, max(write_no) AS write_no
                FROM ({" UNION ALL ".join(bloom_inputs)}) later GROUP BY {word_index}
            ) bloom ON {bloom_join_condition_sql(f"stored.{key}", "bloom.word", "bloom.bits")} AND bloom.write_no > {row_write_no}"""
        return [
            f"SELECT /*+ BROADCAST(bloom) */ {select_body} LEFT ANTI JOIN {bloom_join} WHERE entry IS NULL",
            f"SELECT /*+ BROADCAST(bloom) */ {select_body} LEFT SEMI JOIN {bloom_join} {tombstone_anti_join} WHERE entry IS NULL",
        ]
