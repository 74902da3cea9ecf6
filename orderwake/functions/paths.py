"""Path expressions for files in the landing and staging areas."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, substring_index

STAGING_FOLDER = "orders"


def file_name(path: Column) -> Column:
    """Return the last segment of a path."""
    return substring_index(path, "/", -1)


def staged_path(path: Column) -> Column:
    """Return a landed file's staging path, relative to the staging root."""
    return concat(lit(f"{STAGING_FOLDER}/"), file_name(path))


def staging_uri(path: Column, root: str) -> Column:
    """Return a landed file's full staging URI under `root`."""
    return concat(lit(root.rstrip("/") + "/"), staged_path(path))


def is_landed_file(path: Column, folder: str) -> Column:
    """Check whether the path is a non-hidden `.parquet` file directly in `folder`."""
    name = file_name(path)
    is_direct_child = path == concat(lit(folder.rstrip("/") + "/"), name)
    return is_direct_child & path.endswith(".parquet") & ~name.startswith(".")
