"""The landing zone, where fact files are staged for the loader."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from orderwake.functions.paths import is_landed_file
from orderwake.schemas import LANDING_FILE, STAGED_FACT, FACT_WITH_OFFSET
from orderwake.sources import folders
from orderwake.sources.files import source_file_path, stream_files
from orderwake.sources.filesystem import HadoopPath
from orderwake.sources.scratch import materialize
from orderwake.sources.tables import compute_and_discard

PARQUET_END_MARKER = "PAR1"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# Recursive lookup disables partition discovery, which would ignore top-level files if a partition-like subfolder exists.
_LISTING_OPTIONS = {"pathGlobFilter": "*.parquet", "recursiveFileLookup": True}


@dataclass(frozen=True)
class FileBatch:
    """A batch of landed files that are loaded together.

    `files` has the file listing columns plus `complete` (whether the Parquet file is fully written) and `declared_rows`
    (the footer row count, if known). `rows` holds the readable rows, with schema `schemas.STAGED_FACT`.
    """

    files: DataFrame
    rows: DataFrame


class LandingZone(Protocol):
    def files(self) -> DataFrame:
        """List the current files with their `file_path`, `size_bytes` and `modified_at`."""

    def arrivals(self) -> DataFrame:
        """Stream the `file_path` of each new file. Files whose names start with `_` may be missed."""

    def open(self, files_df: DataFrame) -> FileBatch:
        """Read the files listed in `files_df`, a subset of `files()`."""


class LandingFolder:
    """A flat folder of Parquet files. Dotfiles, subfolders and other file extensions are ignored."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.folder = HadoopPath(spark, path)

    def land(self, facts_df: DataFrame, batch_id: int) -> DataFrame | None:
        """Write a batch as new files and return the stored rows. An empty batch lands no files and returns None.

        The batch is written to a staging folder first, so a retry only completes the interrupted commit. As with
        Spark's own commit protocol, this takes one rename per task that wrote a file.
        """
        staging_dir = self.folder / f"_batches/{batch_id}"
        prefix = f"batch-{batch_id:08d}"
        if staging_dir.exists():
            compute_and_discard(facts_df)
            landed_files = [
                self.folder / name for name in self.folder.glob(f"{prefix}-*.parquet")
            ]
        else:
            self.folder.publish(f"_batches/{batch_id}", facts_df.write.parquet)
            landed_files = []
        if (
            not self._spark.read.schema(FACT_WITH_OFFSET)
            .parquet(staging_dir.uri)
            .isEmpty()
        ):
            for name in staging_dir.glob("*.parquet"):
                landed_files.append(self.folder / f"{prefix}-{name}")
                (staging_dir / name).move_to(landed_files[-1])
        return (
            self._spark.read.schema(FACT_WITH_OFFSET).parquet(
                *[file.uri for file in landed_files]
            )
            if landed_files
            else None
        )

    def read(self) -> DataFrame:
        """Read the fact rows of all landed batches."""
        df = self._spark.read.schema(FACT_WITH_OFFSET).parquet(
            self._require_folder().uri, pathGlobFilter="*.parquet"
        )
        return df.drop("msg_offset")

    def files(self) -> DataFrame:
        return self._landed(folders.list_files(self._require_folder()))

    def arrivals(self) -> DataFrame:
        files_df = self._spark.readStream.load(
            self._require_folder().uri,
            "binaryFile",
            _BINARY_FILE_SCHEMA,
            maxFileAge="36500d",
            **_LISTING_OPTIONS,
        )
        return self._landed(files_df.select(source_file_path()))

    def open(self, files_df: DataFrame) -> FileBatch:
        checked_df = materialize(folders.read_footer_row_counts(files_df)).withColumn(
            "complete", isnotnull("declared_rows")
        )
        return FileBatch(
            checked_df,
            folders.read_parquet_files(
                checked_df.filter("complete"), FACT_WITH_OFFSET, lenient=True
            ),
        )

    def _landed(self, listing_df: DataFrame) -> DataFrame:
        return listing_df.filter(is_landed_file(col("file_path"), self.folder.uri))

    def _require_folder(self) -> HadoopPath:
        return self.folder.require_folder("landing folder")


@dataclass(frozen=True)
class LandingInventory:
    """A landing folder represented by two Parquet tables: a file listing, and the files' rows keyed by `file_path`.

    Prefer this for folders with millions of small files, as it avoids opening each file individually.
    """

    spark: SparkSession
    folder: str
    listing_path: str
    rows_path: str

    def files(self) -> DataFrame:
        return self._landed(
            self.spark.read.schema(LANDING_FILE).parquet(self.listing_path)
        )

    def arrivals(self) -> DataFrame:
        return self._landed(
            stream_files(self.spark, self.listing_path, LANDING_FILE)
        ).select("file_path", "complete")

    def open(self, files_df: DataFrame) -> FileBatch:
        facts_df = self.spark.read.schema(STAGED_FACT).parquet(self.rows_path)
        return FileBatch(
            files_df.withColumn("declared_rows", lit(None).cast("bigint")),
            facts_df.join(files_df.filter("complete"), "file_path", "left_semi"),
        )

    def _landed(self, listing_df: DataFrame) -> DataFrame:
        landed_df = listing_df.filter(is_landed_file(col("file_path"), self.folder))
        return landed_df.withColumn(
            "complete", col("end_marker").eqNullSafe(PARQUET_END_MARKER)
        ).drop("end_marker")
