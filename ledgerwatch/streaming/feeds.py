"""Streaming sources and micro-batch processing helpers."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledgerwatch.session import (
    SHUFFLE_PARTITIONS_SETTING,
    rebind_to_session,
    clone_session,
    run_concurrently,
)
from ledgerwatch.sources.scratch import new_scratch_path, temporary_scratch
from ledgerwatch.sources.tables import RunTable, Table

BatchHandler = Callable[[DataFrame, int], None]

STATE_PARTITIONS = 4
"""Aggregates by date or hour have few keys, regardless of input size."""

MICRO_BATCHES_PER_COMPACTION = 16


@dataclass(frozen=True)
class ParquetFeed:
    """A landing folder that a source appends Parquet files to."""

    spark: SparkSession
    path: str
    schema: str

    def land(self, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.path)

    def stream(self) -> DataFrame:
        return self.spark.readStream.schema(self.schema).parquet(self.path)


def split_into_micro_batches(df: DataFrame, order: str, count: int) -> list[DataFrame]:
    """Split a table into consecutive ranges of roughly equal size, for replay through a feed.

    Args:
        order: The non-null integer column to split on.
    """
    probabilities = [i / count for i in range(1, count)]
    boundaries = (probabilities and df.approxQuantile(order, probabilities, 0.01)) or [
        0
    ] * len(probabilities)
    predicates = [
        "false",
        *[f"{order} <= {int(boundary)}" for boundary in boundaries],
        "true",
    ]
    return [
        df.filter(f"NOT {previous} AND {current}")
        for previous, current in pairwise(predicates)
    ]


def replay(
    run_job: Callable[..., None], *tables: DataFrame, order: str = "seq", count: int = 3
) -> None:
    """Replay the tables as streams, running the job after each micro-batch lands."""
    spark = tables[0].sparkSession
    feeds = [
        ParquetFeed(spark, new_scratch_path(spark, "feed"), df.schema.toDDL())
        for df in tables
    ]
    for batch_dfs in zip(
        *[split_into_micro_batches(df, order, count) for df in tables]
    ):
        for feed, batch_df in zip(feeds, batch_dfs):
            feed.land(batch_df)
        run_job(*[feed.stream() for feed in feeds])


def start(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Start a query that processes all data available since the checkpoint and then stops."""
    return (
        writer.option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def process_available(
    stream: DataFrame, handler: BatchHandler, checkpoint: str
) -> None:
    """Call `handler` with each new micro-batch of a stream and its batch id.

    After a failure the same micro-batch is redelivered with the same id, so `handler` must be
    idempotent.
    """

    def handle_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_scratch(stream.sparkSession):
            handler(batch_df, batch_id)

    start(
        stream.writeStream.foreachBatch(handle_with_cleanup), checkpoint
    ).awaitTermination()


def process_available_updates(
    aggregate_df: DataFrame, handler: BatchHandler, checkpoint: str
) -> None:
    """Call `handler` with the rows of a small streaming aggregate that each micro-batch updates.

    Spark keeps one state store per shuffle partition, which on a large cluster would be far
    more stores than keys. The query therefore runs in its own session with few partitions.
    """
    session = clone_session(
        aggregate_df.sparkSession, {SHUFFLE_PARTITIONS_SETTING: str(STATE_PARTITIONS)}
    )
    writer = rebind_to_session(session, aggregate_df).writeStream.outputMode("update")
    start(writer.foreachBatch(handler), checkpoint).awaitTermination()


def write_micro_batch(batch_id: int, *outputs: tuple[RunTable, DataFrame]) -> None:
    """Write a micro-batch's output to several tables, overwriting any earlier attempt.

    Small files from earlier micro-batches are compacted periodically. Those micro-batches are
    already committed, so they are never replayed.
    """

    def write_output(output: tuple[RunTable, DataFrame]) -> None:
        table, df = output
        partition_by = table.partition_by
        table.part(batch_id).write(
            df.hint("rebalance", *partition_by) if partition_by else df
        )
        if batch_id and batch_id % MICRO_BATCHES_PER_COMPACTION == 0:
            table.compact(without_run=batch_id)

    run_concurrently(outputs[0][0].spark, write_output, outputs)


def materialize_once(path: str, df: DataFrame, *partition_by: str) -> DataFrame:
    """Write `df` on a job's first start and read it back; restarts reuse the stored result."""
    table = Table(df.sparkSession, path, df.schema.toDDL(), partition_by)
    if not table.exists():
        table.write(df.hint("rebalance", *partition_by) if partition_by else df)
    return table.read()
