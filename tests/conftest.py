"""Shared Spark session and dataset fixtures."""

import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from ledgerwatch.session import TASK_ROWS_SETTING, build_session, clone_session
from ledgerwatch.sources.key_table import MIN_BYTES_SETTING
from tests.odd_rows import generate_edge_case_tables, split_across_three_days
from tests.support import (
    get_physical_plan,
    recorded_writes,
    with_write_recording,
    write_dataset,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    # Many short jobs run faster without the optimising JIT compiler.
    java_options = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            # Use a time zone with daylight saving time to expose time-zone-dependent results.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            "spark.buffer.pageSize": "1m",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"{java_options} -Dderby.system.home={base_dir}",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def dataset_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the sample datasets",
            returncode=4,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir():
    return dataset_path("sf0.001")


@pytest.fixture(scope="session")
def larger_dir():
    return dataset_path("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_dataset(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def three_days_dir(tmp_path_factory):
    return write_dataset(
        tmp_path_factory.mktemp("days"),
        split_across_three_days(generate_edge_case_tables(1), seed=1),
    )


@pytest.fixture(scope="session")
def tiny_tasks(spark):
    """A session with 25 rows per task, so that small inputs exercise the large-input code paths."""
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, "25")
    return session


@pytest.fixture(scope="session")
def indexed(spark):
    """A session that writes every load to the warehouse's key table, regardless of size."""
    return clone_session(spark, {MIN_BYTES_SETTING: "0"})


@pytest.fixture(scope="session", autouse=True)
def outcomes(request):
    """Map each selected `case` (session, dataset, query) to a future of its rows and plans.

    A small query leaves most cores idle, so the cases run in the background during other tests.
    """

    def run_case(spark, dataset_dir, query):
        with recorded_writes() as plans:
            # Clone the session because cases run concurrently and some register table names.
            result = query(clone_session(spark, {}), dataset_dir)
        return result.toArrow(), "\n".join([*plans, get_physical_plan(result)])

    patch = pytest.MonkeyPatch()
    for method in ("save", "parquet"):
        patch.setattr(
            DataFrameWriter,
            method,
            with_write_recording(getattr(DataFrameWriter, method)),
        )
    pool, futures = ThreadPoolExecutor(4), {}
    for item in filter(has_case, request.session.items):
        *fixtures, query = case = item.callspec.params["case"]
        futures[case] = pool.submit(
            run_case, *map(request.getfixturevalue, fixtures), query
        )
    yield futures
    pool.shutdown(cancel_futures=True)
    patch.undo()


def has_case(item):
    return "case" in item.fixturenames


def pytest_collection_modifyitems(items):
    items.sort(key=has_case)
