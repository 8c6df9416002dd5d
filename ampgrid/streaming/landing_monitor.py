"""Follow provider fetch attempts as they arrive: per feed, zone and day, the
attempt counts and the latest outcome, kept in streaming state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ampgrid import schemas
from ampgrid.operators.fetches import fetch_attempt_summary
from ampgrid.session import new_run_folder, use_utc
from ampgrid.streaming.common import read_or_empty, run_until_caught_up, table_stream


def landing_monitor(attempts: DataFrame, checkpoint: str, output: str) -> None:
    """Run the monitor over a stream of attempts until it has caught up.

    The aggregate state lives in the checkpoint; each micro-batch replaces
    the stored summary with the complete, updated one.
    """
    summary = fetch_attempt_summary(attempts)

    def store(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    query = (
        summary.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
        .foreachBatch(store).trigger(availableNow=True).start()
    )
    run_until_caught_up(query)


def run_streaming_landing_monitor(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Stream fetch attempts into per feed, zone and day summaries."""
    use_utc(spark)
    work = work or new_run_folder(spark, "landing-monitor")
    stream = table_stream(spark, f"{tables_dir.rstrip('/')}/fetch_log.parquet", schemas.FETCH_LOG)
    landing_monitor(stream, f"{work}/checkpoint", f"{work}/summary")
    return read_or_empty(spark, f"{work}/summary", fetch_attempt_summary(stream).schema)
