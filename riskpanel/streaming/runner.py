"""Run a streaming query with an available-now or processing-time trigger."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from riskpanel.sources.folder import Folder
from riskpanel.sources.workspace import scratch_folder


def run_stream(
    stream: DataFrame,
    job_folder: Folder,
    batch_handler: Callable[[DataFrame, int, Folder], None],
    every: str | None = None,
) -> None:
    """Call ``batch_handler`` on each micro-batch, resuming from the checkpoint in ``job_folder``.

    The handler also receives the batch ID and a scratch folder for intermediate results, which is
    deleted after the batch. Returns once all available data is processed. If ``every`` is set to a
    trigger interval (such as ``"1 minute"``), keeps polling until the query is stopped.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_folder(job_folder.spark, "batch") as scratch:
            batch_handler(batch, batch_id, scratch)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.option(
        "checkpointLocation", job_folder.path_of("stream_checkpoint")
    )
    query = writer.foreachBatch(process_batch).trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
