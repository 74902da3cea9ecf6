"""List, read and write individual files on the executors.

Spark's built-in file sources list folders on the driver and skip empty files and names that start with `_`.
This module represents a listing as a DataFrame, and tasks open the files through Arrow file systems (local, HDFS,
S3, GCS or Azure) using credentials from the executor environment.
"""

import sys
from collections.abc import Iterator
from contextlib import nullcontext, suppress
from functools import cache
from itertools import batched, groupby
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, timestamp_micros
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, StructType

from orderwake.schemas import BIGINT, TEXT, build_struct
from orderwake.session import get_shuffle_partitions
from orderwake.sources.filesystem import HadoopPath
from orderwake.sources.scratch import materialize

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LISTING_ENTRY_SCHEMA = build_struct(
    file_path=TEXT, size_bytes=BIGINT, modified_micros=BIGINT, is_file=BooleanType()
)
_ROWS_PER_BATCH = 10_000
_FILES_PER_BATCH = 32
# Map Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_READ_ERRORS = (OSError, pa.ArrowException)


def list_files(folder: HadoopPath, recursive: bool = False) -> DataFrame:
    """List the `file_path`, `size_bytes` and `modified_at` of each file in `folder`, optionally recursively."""
    entries = level = _list_entries(
        folder.spark.range(1, numPartitions=1).select(
            lit(folder.uri).alias("file_path")
        )
    )
    if recursive:
        entries = level = materialize(level)
        while not (subfolders := level.where(~col("is_file"))).isEmpty():
            level = materialize(_list_entries(repartition_by_file_count(subfolders)))
            entries = entries.union(level)
    modified_at = timestamp_micros("modified_micros").alias("modified_at")
    return entries.where("is_file").select("file_path", "size_bytes", modified_at)


def repartition_by_file_count(files: DataFrame) -> DataFrame:
    """Repartition a materialized listing by file count. Sizing it by bytes would leave it in a single partition."""
    num_partitions = min(files.count() or 1, get_shuffle_partitions(files.sparkSession))
    return files.repartition(num_partitions, "file_path")


def read_whole_text_files(files: DataFrame) -> DataFrame:
    """Read each listed file into a (`file_path`, `file_text`) row, replacing invalid UTF-8 with U+FFFD."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs_cache = _FileSystemCache()
        for paths in batched(_iter_file_paths(batches), _FILES_PER_BATCH):
            texts = [
                fs_cache.read(path).decode("utf-8-sig", "replace") for path in paths
            ]
            yield pa.record_batch({"file_path": paths, "file_text": texts})

    return repartition_by_file_count(files).mapInArrow(
        read_partition, "file_path string, file_text string"
    )


def read_footer_row_counts(files: DataFrame) -> DataFrame:
    """Add each Parquet file's row count as `declared_rows`, reading only the footer. Unreadable footers give null."""

    @arrow_udf("bigint")
    def read_row_counts(paths: pa.Array) -> pa.Array:
        fs_cache = _FileSystemCache()
        counts = [None] * len(paths)
        for index, path in enumerate(paths.to_pylist()):
            with suppress(*_READ_ERRORS), fs_cache.open(path) as file:
                counts[index] = pq.read_metadata(file).num_rows
        return pa.array(counts, pa.int64())

    return repartition_by_file_count(files).withColumn(
        "declared_rows", read_row_counts("file_path")
    )


def read_parquet_files(
    files: DataFrame,
    schema: StructType,
    path_column: str = "file_path",
    lenient: bool = False,
) -> DataFrame:
    """Read the listed Parquet files with `schema`, adding each row's source path as `path_column`.

    Missing columns are filled with nulls. A corrupt file or a value incompatible with `schema` fails the job. If
    `lenient` is set, rows read before the error are kept and the rest of that file is skipped.
    """
    output_schema = build_struct(schema, **{path_column: TEXT})
    read_schema = to_arrow_schema(schema)
    arrow_output_schema = to_arrow_schema(output_schema)

    def read_file(fs_cache: _FileSystemCache, path: str) -> Iterator[pa.RecordBatch]:
        with suppress(*_READ_ERRORS) if lenient else nullcontext(), fs_cache.open(
            path
        ) as file:
            parquet_file = pq.ParquetFile(file, coerce_int96_timestamp_unit="us")
            for batch in parquet_file.iter_batches(
                _ROWS_PER_BATCH, columns=read_schema.names, use_threads=False
            ):
                file_columns = dict(zip(batch.schema.names, batch.columns))
                columns = [
                    file_columns[name] if name in file_columns else pa.nulls(len(batch))
                    for name in read_schema.names
                ]
                yield pa.record_batch(
                    [*columns, pa.repeat(path, len(batch))], schema=arrow_output_schema
                )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs_cache = _FileSystemCache()
        file_batches = (
            batch
            for path in _iter_file_paths(batches)
            for batch in read_file(fs_cache, path)
        )
        return map(pa.concat_batches, batched(file_batches, _FILES_PER_BATCH))

    return repartition_by_file_count(files.select("file_path")).mapInArrow(
        read_partition, output_schema
    )


def write_by_folder(df: DataFrame, prefix: str) -> DataFrame:
    """Write each row as Parquet under the path in its `folder` column and return each output `file_path`.

    Large folders are split across tasks. Files become visible only when complete and are named by `prefix` and
    partition ID, so a retried task or job overwrites the same file.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs_cache = _FileSystemCache()
        file_name = f"{prefix}-{TaskContext.get().partitionId():05d}.parquet"
        paths = []
        for folder, group in groupby(_split_batches_by_folder(batches), itemgetter(0)):
            paths.append(f"{folder}/{file_name}")
            fs_cache.write(paths[-1], (batch for _, batch in group))
        yield pa.record_batch({"file_path": pa.array(paths, pa.string())})

    rebalanced_df = df.hint("rebalance", "folder").sortWithinPartitions("folder")
    return materialize(rebalanced_df.mapInArrow(write_partition, "file_path string"))


def _list_entries(folders: DataFrame) -> DataFrame:
    schema = to_arrow_schema(_LISTING_ENTRY_SCHEMA)

    def list_folder_contents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        fs_cache = _FileSystemCache()
        for folder in _iter_file_paths(batches):
            fs, path = fs_cache.locate(folder)
            for entries in batched(
                fs.get_file_info(FileSelector(path)), _ROWS_PER_BATCH
            ):
                rows = [
                    (
                        f"{folder}/{e.base_name}",
                        e.size,
                        (e.mtime_ns or 0) // 1000,
                        e.is_file,
                    )
                    for e in entries
                ]
                yield pa.record_batch(list(zip(*rows)), schema=schema)

    return folders.mapInArrow(list_folder_contents, _LISTING_ENTRY_SCHEMA)


def _iter_file_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[str]:
    return (path for batch in batches for path in batch["file_path"].to_pylist())


def _split_batches_by_folder(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        folder_runs = pc.run_end_encode(batch["folder"])
        data_batch = batch.drop_columns("folder")
        run_ends = folder_runs.run_ends.to_pylist()
        for folder, start, end in zip(
            folder_runs.values.to_pylist(), [0, *run_ends], run_ends
        ):
            yield folder, data_batch[start:end]


class _FileSystemCache:
    """Per-task cache of Arrow file systems. Accepts unescaped Hadoop URIs: `scheme://authority/path` or `file:/path`."""

    def __init__(self):
        self._connect = cache(FileSystem.from_uri)

    def locate(self, uri: str) -> tuple[FileSystem, str]:
        scheme, _, rest = uri.partition(":")
        authority, _, path = rest.removeprefix("//").partition("/")
        fs, root = self._connect(f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/")
        return fs, f"{root.rstrip('/')}/{path}"

    def open(self, uri: str) -> pa.NativeFile:
        fs, path = self.locate(uri)
        return fs.open_input_file(path)

    def read(self, uri: str) -> bytes:
        with self.open(uri) as file:
            return file.read()

    def write(self, uri: str, batches: Iterator[pa.RecordBatch]) -> None:
        fs, path = self.locate(uri)
        folder = path.rpartition("/")[0]
        first_batch = next(batches)
        temp_path = f"{folder}/.{uuid4().hex}"
        fs.create_dir(folder)
        with pq.ParquetWriter(
            temp_path, first_batch.schema, fs, store_schema=False
        ) as writer:
            writer.write_batch(first_batch)
            for batch in batches:
                writer.write_batch(batch)
        fs.move(temp_path, path)
