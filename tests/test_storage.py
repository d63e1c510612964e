"""Tests for result tables, scratch storage and SQL databases."""

from datetime import date
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import expr
from ledgerwatch.sources.packing import bin_pack_files
from ledgerwatch.sources.scratch import CHECKPOINT_SETTING, snapshot, temporary_scratch
from ledgerwatch.sources.tables import DatePartitionedTable, RunTable, Table
from tests.support import to_multiset, list_files_with_mtime, make_df, collect_multiset


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "odd [name] 100%")


def ids(df):
    return sorted(row.id for row in df.collect())


def test_failed_write_leaves_previous_version_readable(spark, path):
    table = Table(spark, path, "id bigint")
    assert not table.exists() and ids(table.read()) == []
    assert table.write(spark.range(2)) == 2

    with pytest.raises(Exception, match="lost"):
        table.write(
            spark.range(9).selectExpr("if(id = 8, raise_error('lost'), id) AS id")
        )

    previous_df = table.read()
    table.write(spark.range(5, 6))
    assert ids(previous_df) == [0, 1] and ids(table.read()) == [5]


def test_rerun_overwrites_only_its_own_partition(spark, path):
    table = RunTable(spark, path, "id bigint")
    special_run_id = "manual/2025-03-03T00:00+07 version=9*"
    table.part(0).write(spark.range(1))
    table.part(special_run_id).write(spark.range(1, 3))
    table.part(special_run_id).write(spark.range(3, 4))

    assert collect_multiset(table.read_with_run()) == to_multiset(
        [(0, "0"), (3, special_run_id)]
    )
    assert ids(table.read(without_run=0)) == [3] and ids(
        table.read(without_run=special_run_id)
    ) == [0]


def test_date_partitioned_write_preserves_other_partitions(spark, path):
    schema = "id bigint, day date"
    monday = date(2025, 3, 3)
    tuesday = date(2025, 3, 4)
    table = DatePartitionedTable(spark, path, schema, ["day"])
    table.write(make_df(spark, [(1, monday), (2, tuesday), (3, None)], schema))
    table.write(make_df(spark, [(4, tuesday)], schema))
    table.write(make_df(spark, [], schema))

    assert collect_multiset(table.read()) == to_multiset(
        [(1, monday), (4, tuesday), (3, None)]
    )


def test_compaction_preserves_rows_and_run_ids_and_rewrites_only_changed_partitions(
    spark, path
):
    schema = "id bigint, day date"
    monday = date(2025, 3, 3)
    tuesday = date(2025, 3, 4)
    table = RunTable(spark, path, schema, ["day"])
    for run_id in ("a b", "c"):
        table.part(run_id).write(
            make_df(spark, [(1, monday), (2, tuesday), (3, None)], schema)
        )
    table.part("empty").write(make_df(spark, [], schema))
    before = collect_multiset(table.read_with_run())

    assert table.compact() == 6
    Path(path, "merged", "version=1", "_SUCCESS").unlink()
    assert (
        collect_multiset(table.read_with_run()) == before
        and len(table.read().inputFiles()) == 6
    )
    assert table.compact() == 6
    assert (
        collect_multiset(table.read_with_run()) == before
        and len(table.read().inputFiles()) == 3
    )

    files_before = list_files_with_mtime(path)
    assert table.compact() == 0 and list_files_with_mtime(path) == files_before
    table.part("late").write(make_df(spark, [(4, None)], schema))
    assert table.compact() == 3
    assert table.runs() == {"a b", "c", "empty", "late"}
    assert ids(table.read(without_run="a b")) == [1, 2, 3, 4] and ids(
        table.read_run("late")
    ) == [4]


def test_compaction_after_small_load_skips_full_size_files(spark, path):
    table = RunTable(spark, path, "id bigint, day date", ["day"])

    def write_run(run_id, first_count, second_count):
        columns = f"xxhash64('{run_id}', id) AS id", "DATE '2025-03-03' AS day"
        df = spark.range(first_count + second_count).repartitionById(
            2, expr(f"int(id < {first_count})")
        )
        table.part(run_id).write(df.selectExpr(*columns))

    write_run("large", 20_000, 10)
    write_run("half", 7000, 7001)
    assert table.compact(target_bytes=100_000) == 7010
    write_run("small", 30, 40)
    before = collect_multiset(table.read_with_run())
    assert table.compact(target_bytes=50_000) == 70

    for file in table.unused_files():
        Path(file).write_text("made unreadable for the test")
    assert (
        len(table.unused_files()) == 4
        and collect_multiset(table.read_with_run()) == before
    )
    assert table.compact(target_bytes=50_000) == 0
    assert table.compact(target_bytes=1_000_000) == before.total()
    assert (
        collect_multiset(table.read_with_run()) == before
        and len(table.read().inputFiles()) == 1
    )


@given(st.dictionaries(st.text(), st.integers(1, 150)))
def test_bin_packing_groups_files_that_fit_within_target_size(sizes):
    bins = bin_pack_files(sizes, target_bytes=100)

    assert bool(bins) == (len(sizes) > 1 and sum(sorted(sizes.values())[:2]) <= 100)
    assert all(len(files) > 1 and sum(map(sizes.get, files)) <= 100 for files in bins)
    assert len(set().union(*bins)) == sum(map(len, bins))


def test_unpartitioned_table_compacts_only_small_files(spark, path):
    def write_run(run_id, count):
        table.part(run_id).write(
            spark.range(0, count, 1, 1).selectExpr(f"xxhash64('{run_id}', id) id")
        )

    table = RunTable(spark, path, "id bigint")
    write_run("full", 20_000)
    assert table.compact(target_bytes=100_000) == 0
    (large_file,) = table.read().inputFiles()
    for run_id, count in [("a b", 3), ("empty", 0), ("c", 4)]:
        write_run(run_id, count)
    before = collect_multiset(table.read_with_run())

    assert table.compact(target_bytes=100_000) == 7

    for file in table.unused_files():
        Path(file).write_text("made unreadable for the test")
    assert (
        len(table.unused_files()) == 4
        and collect_multiset(table.read_with_run()) == before
    )
    assert (
        len(table.read().inputFiles()) == 2 and large_file in table.read().inputFiles()
    )
    assert (
        table.compact(target_bytes=100_000) == 0 and table.read_run("a b").count() == 3
    )


@pytest.mark.parametrize("periods", [["day"], []], ids=["by day", "not split"])
def test_compacted_run_can_be_withdrawn_or_overwritten(spark, path, periods):
    schema = "id bigint, day date"
    table = RunTable(spark, path, schema, periods)
    for run_id in (1, 2, 3):
        table.part(run_id).write(make_df(spark, [(run_id, None)], schema))
    table.compact()

    table.part(1).withdraw()
    table.part(2).write(make_df(spark, [(20, None)], schema))

    assert ids(table.read()) == [3, 20] and table.runs() == {"2", "3"}
    assert table.compact() == 2 and ids(table.read()) == [3, 20]
    table.part(1).write(make_df(spark, [(10, None)], schema))
    assert ids(table.read_run("1")) == [10]


def test_snapshots_use_checkpoint_dir_and_temporary_scratch_removes_only_its_own(spark):
    def get_first_input_file(df):
        return Path(df.inputFiles()[0].removeprefix("file://"))

    shared_file = get_first_input_file(snapshot(spark.range(1)))
    with temporary_scratch(spark):
        temp_file = get_first_input_file(snapshot(spark.range(1)))
        assert temp_file.exists()

    assert shared_file.is_relative_to(spark.conf.get(CHECKPOINT_SETTING))
    assert shared_file.exists() and not temp_file.exists()
