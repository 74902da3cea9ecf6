"""The warehouse: a catalog database with the fact table and the per-user summary."""

import re
from functools import reduce

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructField, StructType

from orderwake.functions.sums import WIDE_INTEGER
from orderwake.operators.summary import ORDER_TOTAL, TOP_SPENDER
from orderwake.schemas import BIGINT, FACT, EMPTY_SCHEMA, SUMMARY, TEXT, build_struct
from orderwake.sources.filesystem import HadoopPath
from orderwake.sources.merge_table import MergeTable
from orderwake.sources.tables import Table

DEFAULT_DATABASE = "etl_warehouse"

# The source of a fact row: a landed file or a topic message. Stored, but hidden from the catalog view.
FACT_LINEAGE = build_struct(file_path=TEXT, msg_offset=BIGINT)
# Per-row metadata written by summary merges. Also hidden from the catalog view.
SUMMARY_MERGE_METADATA = build_struct(
    exact_items=WIDE_INTEGER, merge_action=TEXT, merged_by=TEXT
)

# Metadata key that marks a column added by schema evolution as an order field or an item field.
_FIELD_OF_KEY = "field_of"


class StatementError(Exception):
    """Raised when a user-supplied SQL statement fails."""

    def __init__(self, statement: str, cause: Exception):
        super().__init__(
            f"statement failed (it must be one query, and cannot write):\n{statement.strip()}\n{cause}"
        )


class WarehouseTable(MergeTable):
    """A table whose current rows are exposed in SQL as a view over its origin and its own files.

    The files are the source of truth. Opening the table syncs the catalog with them, which supports
    session-scoped catalogs and recovers from an interruption between a write and its registration.
    """

    def __init__(
        self,
        warehouse: "Warehouse",
        name: str,
        schema: StructType,
        key: str,
        hidden_schema: StructType,
        origin: str | None,
    ):
        spark = warehouse.spark
        path = f"{warehouse.path}/{name}"
        super().__init__(
            spark,
            path,
            build_struct(schema, hidden_schema),
            key,
            origin and HadoopPath(spark, origin).uri,
        )
        self.name = f"`{warehouse.database}`.`{name}`"
        self._files = f"`{warehouse.database}_files`.{name}"
        self._hidden = hidden_schema.names
        self._owner = self.root.uri.replace("'", "%27")
        self._registered: tuple | None = None
        if schema_versions := self.root.glob("schema-*"):
            self.schema = spark.read.parquet(
                (self.root / schema_versions[-1]).uri
            ).schema

    def register(self) -> None:
        """Create or update the catalog entries to match the current files and schema."""
        sources = {self._files: self.folder.uri}
        if self._origin and self.version == 0:
            sources[f"{self._files}_origin"] = self._origin
        entries_sql = (
            f"({' UNION ALL '.join(f'SELECT * FROM {name}' for name in sources)})"
        )
        view_sql = self._current_rows(
            entries_sql,
            self._files,
            [name for name in self.columns if name not in self._hidden],
        )
        if self._registered == (sources, view_sql):
            self.spark.catalog.refreshTable(self._files)
            return
        if not self._registered:
            self._require_own_entry()
        for name, location in sources.items():
            # These are external tables, so dropping them does not delete any files.
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
            self.spark.catalog.createTable(
                name, location, "parquet", self.schema, recursiveFileLookup="true"
            )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name} COMMENT r'{self._owner}' AS {view_sql}"
        )
        self._registered = sources, view_sql

    def widen(
        self, order_fields: StructType, item_fields: StructType = EMPTY_SCHEMA
    ) -> None:
        """Add nullable columns to the schema without rewriting data. Existing columns must keep their type."""
        fields_by_name = {field.name.lower(): field for field in self.schema}
        new_fields = []
        for level, fields in {"order": order_fields, "item": item_fields}.items():
            for field in fields:
                existing_field = fields_by_name.get(field.name.lower())
                if existing_field is None:
                    new_fields.append(
                        StructField(
                            field.name, field.dataType, metadata={_FIELD_OF_KEY: level}
                        )
                    )
                elif (existing_field.name, existing_field.dataType) != (
                    field.name,
                    field.dataType,
                ):
                    raise ValueError(
                        f"{self.name} already has the column {existing_field.simpleString()}"
                    )
        if new_fields:
            self.schema = build_struct(self.schema, new_fields)
            empty_df = self.spark.createDataFrame([], self.schema).limit(0)
            self.root.publish(f"schema-{len(self.schema):05d}", empty_df.write.parquet)
            self.register()

    def added_fields(self) -> tuple[StructType, StructType]:
        """Return the order fields and item fields added by `widen`."""
        order_fields, item_fields = (
            build_struct(
                **{
                    field.name: field.dataType
                    for field in self.schema
                    if field.metadata.get(_FIELD_OF_KEY) == level
                }
            )
            for level in ("order", "item")
        )
        return order_fields, item_fields

    def append(
        self, df: DataFrame, label: str | None = None, applied: DataFrame | None = None
    ) -> DataFrame:
        appended_df = super().append(df, label, applied)
        self.register()
        return appended_df

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        super().replace(df, label)
        self.register()

    def _require_own_entry(self) -> None:
        catalog = self.spark.catalog
        if (
            catalog.tableExists(self.name)
            and catalog.getTable(self.name).description != self._owner
        ):
            raise ValueError(f"{self.name} already exists outside this warehouse")
        for name in (self._files, f"{self._files}_origin"):
            if (
                catalog.tableExists(name)
                and catalog.getTable(name).tableType != "EXTERNAL"
            ):
                raise ValueError(f"{name} already exists outside this warehouse")


class Warehouse:
    """The warehouse tables. Initialization creates the database and `orders_fact` if missing, preserving existing data.

    `orders_summary` is registered once it has been built. `fact_origin` points to existing Parquet fact data, which is
    read in place and never modified. Two reports accompany the summary: `top_users` as of the last rebuild, and the
    `order_totals` included in it. The `<database>_files` database holds the external tables that back the views.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        database: str = DEFAULT_DATABASE,
        fact_origin: str | None = None,
    ):
        if not re.fullmatch(r"\w+", database, re.ASCII):
            raise ValueError(
                f"a database name has only letters, digits and underscores: {database!r}"
            )
        self.spark = spark
        self.path = HadoopPath(spark, path).uri
        self.database = database
        for name in (database, f"{database}_files"):
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION {{path}}",
                path=self.path,
            )
        self.fact = WarehouseTable(
            self, "orders_fact", FACT, "mongodb_id", FACT_LINEAGE, fact_origin
        )
        self.summary = WarehouseTable(
            self, "orders_summary", SUMMARY, "user_id", SUMMARY_MERGE_METADATA, None
        )
        self.order_totals = Table(spark, f"{self.path}/order_totals", ORDER_TOTAL)
        self.top_users = Table(spark, f"{self.path}/top_users", TOP_SPENDER)
        self.fact.register()
        if self.summary.version > 0:
            self.summary.register()

    def table(self, name: str) -> DataFrame:
        """Read a table from the catalog."""
        return self.spark.table(f"`{self.database}`.`{name}`")

    def list_tables(self) -> DataFrame:
        """Return the `table_name` of each table in the database, excluding temporary views."""
        tables_df = self.spark.sql(f"SHOW TABLES IN `{self.database}`")
        return tables_df.filter(~col("isTemporary")).select(
            col("tableName").alias("table_name")
        )

    def describe_tables(self) -> DataFrame:
        """Return each table's name, comma-separated column names and row count."""
        descriptions = [
            self._describe(row.table_name) for row in self.list_tables().collect()
        ]
        return reduce(DataFrame.unionByName, descriptions)

    def sql(self, statement: str, args: dict | None = None) -> DataFrame:
        """Run a read-only query with the warehouse as the current database. `args` binds `:name` parameters.

        The statement is wrapped in parentheses, where Spark's grammar allows queries but not DDL or DML.
        """
        previous_database = self.spark.catalog.currentDatabase()
        self.spark.catalog.setCurrentDatabase(f"`{self.database}`")
        try:
            return self.spark.sql(f"({statement.strip().removesuffix(';')}\n)", args)
        except PySparkException as error:
            raise StatementError(statement, error) from error
        finally:
            self.spark.catalog.setCurrentDatabase(previous_database)

    def _describe(self, name: str) -> DataFrame:
        df = self.table(name)
        return df.select(
            lit(name).alias("table_name"),
            lit(",".join(df.columns)).alias("column_names"),
            count("*").alias("row_count"),
        )
