"""Helpers for building small test tables and comparing results."""

from collections import Counter
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from ledgerwatch.schema import STAGED_SPECS, SPECS_BY_NAME, STORED_SPECS
from ledgerwatch.sources.datasets import INBOX_SCHEMA
from ledgerwatch.sources.scratch import new_scratch_path, temporary_scratch

_write_plans = ContextVar("write_plans", default=None)

ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(15,2)": pa.decimal128(15, 2),
    "decimal(18,2)": pa.decimal128(18, 2),
}
DATASET_SCHEMAS = {
    **{f"staged_{spec.name}": spec.staged_schema for spec in STAGED_SPECS},
    **{f"stored_{spec.name}": spec.stored_schema for spec in STORED_SPECS},
    "inbox_files": INBOX_SCHEMA,
}


def make_arrow_table(rows, schema):
    """Build an Arrow table from tuples or dicts, filling missing columns with null."""
    columns = dict(column.split() for column in schema.split(", "))
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(
        records, pa.schema({n: ARROW_TYPES[t] for n, t in columns.items()})
    )


def make_df(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_staged_tables(spark, **tables):
    """Build a batch from tuples of each table's leading columns, assigning `seq` in input order."""
    return {
        name: make_df(
            spark,
            [(n, None, *r) for n, r in enumerate(rows)],
            SPECS_BY_NAME[name].staged_schema,
        )
        for name, rows in tables.items()
    }


def make_stored_tables(spark, **tables):
    """Build stored tables from tuples of their leading columns; omitted tables are empty."""
    return {
        s.name: make_df(spark, tables.get(s.name, []), s.stored_schema)
        for s in STORED_SPECS
    }


def write_dataset(folder, tables, **options):
    for name, schema in DATASET_SCHEMAS.items():
        table = make_arrow_table(tables.get(name, []), schema)
        pq.write_table(table, Path(folder) / f"{name}.parquet", **options)
    return str(folder)


def read_rows(folder, name):
    return pq.read_table(Path(folder) / f"{name}.parquet").to_pylist()


def read_state(folder, state):
    """Read a dataset's staged or stored tables as lists of dicts."""
    specs = STAGED_SPECS if state == "staged" else STORED_SPECS
    return {spec.name: read_rows(folder, f"{state}_{spec.name}") for spec in specs}


def run_sql(folder, statement):
    """Run DuckDB SQL against a dataset and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in DATASET_SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def to_multiset(rows):
    """Convert rows to an unordered multiset, rounding floats to 10 significant digits."""
    values = (row.values() if isinstance(row, dict) else row for row in rows)
    return Counter(
        tuple(
            float(f"{value:.10g}") if isinstance(value, float) else value
            for value in row
        )
        for row in values
    )


def collect_multiset(df, *columns):
    """Collect a DataFrame as a multiset, optionally selecting only the given columns."""
    return to_multiset(df.select(*columns or ["*"]).collect())


def get_physical_plan(df):
    """Return the physical plan as text. After an action, this is the final adaptive (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def list_files_with_mtime(folder):
    return sorted((path, path.stat().st_mtime_ns) for path in Path(folder).rglob("*"))


def count_parquet_rows(folder):
    """Return the total row count of all Parquet part files under a folder."""
    return sum(
        pq.read_metadata(file).num_rows for file in Path(folder).rglob("part-*.parquet")
    )


def measure_scratch_rows(spark, job):
    """Run `job` and return its result and the number of rows it wrote to scratch space."""
    with temporary_scratch(spark):
        return job(), count_parquet_rows(Path(new_scratch_path(spark, "any")).parent)


def with_write_recording(write_method):
    """Wrap a DataFrameWriter method so that `recorded_writes` captures its physical plan."""

    def record_and_write(writer, *args, **kwargs):
        if (plans := _write_plans.get()) is not None:
            plans.append(writer._df._jdf.queryExecution().sparkPlan().toString())
        return write_method(writer, *args, **kwargs)

    return record_and_write


@contextmanager
def recorded_writes():
    """Capture the physical plan of every write in the block, including snapshots."""
    plans = []
    token = _write_plans.set(plans)
    try:
        yield plans
    finally:
        _write_plans.reset(token)
