"""Shared helpers for the predefined queries."""

from datetime import datetime, timezone
from uuid import uuid4

from pyspark.sql import SparkSession

from orderwake.session import configure
from orderwake.sources.dataset import get_table_path
from orderwake.sources.scratch import create_scratch_folder
from orderwake.sources.warehouse import DEFAULT_DATABASE, Warehouse

# Queries run as of this fixed timestamp so their results are deterministic.
CLOCK = datetime(2024, 2, 1, tzinfo=timezone.utc)


def generate_database_name() -> str:
    """Generate a unique database name for a run."""
    return f"{DEFAULT_DATABASE}_{uuid4().hex[:12]}"


def new_warehouse(
    spark: SparkSession, initial_fact_path: str | None = None
) -> Warehouse:
    """Create an isolated warehouse for a single run."""
    return Warehouse(
        configure(spark),
        create_scratch_folder(spark),
        generate_database_name(),
        initial_fact_path,
    )


def new_loaded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse whose fact table is seeded with all landed rows."""
    return new_warehouse(spark, get_table_path(data_dir, "landed_facts"))
