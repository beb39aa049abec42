"""Run streaming queries that write micro-batches to output tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from itemlens.sources.tables import Outputs
from itemlens.staging import Staged, stage

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"


@dataclass(frozen=True)
class Schedule:
    """Trigger settings. Without an ``interval`` (e.g. ``"1 minute"``), the stream processes available data and stops."""

    interval: str | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = Schedule()


def run_stream(
    df: DataFrame,
    outputs: Outputs,
    schedule: Schedule,
    process_batch: Callable[[Staged, int], None],
    mode: str = "append",
) -> None:
    """Call ``process_batch`` with each non-empty micro-batch and its batch ID.

    On restart, Spark replays the last batch with the same ID; table writes are idempotent per batch ID.
    """

    def stage_and_process(batch: DataFrame, batch_id: int) -> None:
        staged = stage(batch)
        if not staged.rows:
            return
        # Stateful streams run with AQE disabled, but the batch queries on the staged rows need it.
        conf = batch.sparkSession.conf
        original_aqe = conf.get(_AQE_ENABLED_KEY)
        conf.set(_AQE_ENABLED_KEY, outputs.spark.conf.get(_AQE_ENABLED_KEY))
        try:
            process_batch(staged, batch_id)
        finally:
            conf.set(_AQE_ENABLED_KEY, original_aqe)

    trigger = (
        {"processingTime": schedule.interval}
        if schedule.interval
        else {"availableNow": True}
    )
    writer = df.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{outputs.path}/progress"
    )
    writer.trigger(**trigger).foreachBatch(stage_and_process).start().awaitTermination()
