"""Versioned Parquet tables whose writes can be safely retried after a failure.

Rows are stored as plain Parquet under `version=<n>/batch=<label>/`. An append adds a batch folder and an
overwrite adds a version folder, each with a single rename, so readers never see a partial write and a job can
overwrite the table it reads from. Nothing is deleted. Each table supports one writer at a time.
"""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from orderwake.schemas import BIGINT, build_struct
from orderwake.sources.filesystem import HadoopPath


class Table:
    """A table that supports labelled appends and full overwrites.

    `origin` is the path of existing Parquet data that seeds the table. It is read in place, never modified,
    and superseded by the first overwrite. Columns missing from a file or a write are null.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        origin: str | None = None,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.root = HadoopPath(spark, path)
        self.schema = schema
        self._origin = origin
        self._partition_by = list(partition_by)
        self._version = -1

    @property
    def version(self) -> int:
        """The number of overwrites so far. Version folders are listed only when the cached version is stale."""
        cached_dir, next_dir = (
            self.root / f"version={self._version + step}" for step in range(2)
        )
        if next_dir.exists() or not cached_dir.exists():
            self._version = max(
                (
                    int(name.removeprefix("version="))
                    for name in self.root.glob("version=*")
                ),
                default=0,
            )
        return self._version

    @property
    def folder(self) -> HadoopPath:
        """The folder of the current version."""
        return (self.root / f"version={self.version}").make_folder()

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later writes do not affect the returned DataFrame."""
        df = self._scan(self.folder.uri)
        if self._origin and self.version == 0:
            return self._scan(self._origin).unionByName(df)
        return df

    def read_appends(self) -> DataFrame:
        """Stream the rows written to the current version, excluding the origin data."""
        reader = self.spark.readStream.schema(self.schema)
        return reader.parquet(self.folder.uri, recursiveFileLookup=True)

    def current_batches(self) -> list[str]:
        """Return the sorted batch labels of the current version."""
        return [name.removeprefix("batch=") for name in self.folder.glob("batch=*")]

    def has_batch(self, label: str) -> bool:
        """Return whether a batch with this label was committed to the current or a superseded version."""
        return (self.folder / f"batch={label}").exists() or (
            self.root / f"_superseded/{label}"
        ).exists()

    def read_batch(self, label: str) -> DataFrame:
        """Read the batch with the given label."""
        batch_dir = self.folder / f"batch={label}"
        return self._scan(
            (
                batch_dir
                if batch_dir.exists()
                else self.root / self.root.glob(f"version=*/batch={label}")[0]
            ).uri
        )

    def append(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Append `df` unless a batch with this label is already committed, and return that batch's stored rows."""
        label = label or uuid4().hex
        if not self.has_batch(label):
            self.root.publish(
                f"version={self.version}/batch={label}",
                lambda path: self._write(df, path),
            )
        return self.read_batch(label)

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        """Overwrite the table with `df`."""
        batch_name = f"batch={label or uuid4().hex}"
        for superseded_label in self.current_batches():
            (self.root / f"_superseded/{superseded_label}").make_folder()
        self.root.publish(
            f"version={self.version + 1}",
            lambda path: self._write(df, f"{path}/{batch_name}"),
        )

    def _scan(self, path: str) -> DataFrame:
        reader = self.spark.read.schema(self.schema)
        return reader.parquet(path, recursiveFileLookup=not self._partition_by).select(
            *self.schema.names
        )

    def _write(self, df: DataFrame, path: str) -> None:
        df.to(self.schema).write.parquet(path, partitionBy=self._partition_by)


class KeyedTable:
    """A table with one row per key, maintained by upserts ordered by batch ID.

    An upsert writes only the changed rows, and readers select the latest row per key. The table is
    compacted every `compact_every` batches, which bounds the number of stored rows per key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        compact_every: int = 360,
    ):
        self._changes = Table(
            spark, path, build_struct(schema.toNullable(), batch_id=BIGINT)
        )
        self._keys = list(keys)
        self._compact_every = compact_every

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert `df`, which must have at most one row per key. Replaying a batch leaves the table unchanged."""
        if self._changes.has_batch(str(batch_id)):
            compute_and_discard(df)
            return
        self._changes.append(df.withColumn("batch_id", lit(batch_id)), str(batch_id))
        if (batch_id + 1) % self._compact_every == 0:
            self._changes.replace(self._newest())

    def read(self) -> DataFrame:
        return self._newest().drop("batch_id")

    def _newest(self) -> DataFrame:
        changes_df = self._changes.read()
        if len(self._changes.current_batches()) <= 1:
            return changes_df
        recency_rank = row_number().over(
            Window.partitionBy(*self._keys).orderBy(desc("batch_id"))
        )
        return (
            changes_df.withColumn("_age", recency_rank)
            .filter(col("_age") == 1)
            .drop("_age")
        )


def compute_and_discard(batch_df: DataFrame) -> None:
    """Write a replayed batch to the no-op sink, since a stateful stream commits state only for computed batches."""
    batch_df.write.format("noop").mode("append").save()
