"""Synthetic data generation exposed as a query, scaled to match a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.operators.joins import union_with_table_name
from ledgerwatch.plans.stages import run_generation
from ledgerwatch.schema import SPECS_BY_NAME
from ledgerwatch.sources.datasets import read_stored
from ledgerwatch.sources.scratch import new_scratch_path
from ledgerwatch.synthetic.batch import Recipe


def generate_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate a batch with the stored customer count; return its ids, foreign keys and amounts."""
    config = Recipe.for_customers(read_stored(spark, sf_dir)["customers"].count())
    batch = run_generation(spark, config, new_scratch_path(spark, "generated"))
    tables = {
        name: batch[name].withColumnRenamed(SPECS_BY_NAME[name].id, "id")
        for name in batch
    }
    foreign_keys = ["customer_id", "from_account_id", "to_account_id", "device_id"]
    return union_with_table_name(tables).select(
        "table_name", "seq", "id", "national_id", *foreign_keys, "amount"
    )
