"""Shared storage for intermediate results, so that they survive executor loss."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from riskpanel.checks import require
from riskpanel.session import max_broadcast_rows
from riskpanel.sources.folder import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
OWNERSHIP_MARKER = "_riskpanel"

log = logging.getLogger(__name__)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, setting it on the SparkContext if needed.

    If none is configured, local mode falls back to a temporary directory; other masters raise.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if root is None:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="riskpanel-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root


def _make_unique_location(spark: SparkSession, purpose: str) -> tuple[Folder, str]:
    return (
        Folder(spark, get_checkpoint_root(spark)) / "riskpanel",
        f"{purpose}-{uuid.uuid4().hex[:12]}",
    )


def prepare_job_folder(
    spark: SparkSession, job_name: str, output_dir: str | None = None
) -> Folder:
    """Prepare a job's output folder: ``output_dir`` if given, or a new folder in shared storage.

    Reruns overwrite a job's previous outputs. To protect unrelated data, a non-empty folder
    without the ownership marker is rejected.
    """
    if output_dir is None:
        parent, name = _make_unique_location(spark, job_name)
        output_folder = parent / name
    else:
        output_folder = Folder(spark, str(output_dir))
    if not output_folder.exists(OWNERSHIP_MARKER):
        require(
            not output_folder.entries(".", "*"),
            f"{output_folder.path} holds other files; choose an empty folder",
        )
        output_folder.write_text(
            OWNERSHIP_MARKER, "Jobs replace their own earlier outputs in this folder.\n"
        )
    log.info("%s writes to %s", job_name, output_folder.path)
    return output_folder


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[Folder]:
    """Yield a temporary folder in shared storage and delete it on exit."""
    parent, name = _make_unique_location(spark, purpose)
    try:
        yield parent / name
    finally:
        parent.discard(name)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a reliable checkpoint so that a DataFrame used several times is not recomputed."""
    get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def share_shuffle(rows: DataFrame) -> DataFrame:
    """Rebuild a DataFrame from its RDD so that downstream queries reuse its shuffle output.

    Each query on a DataFrame reruns the shuffle, whereas jobs on the same RDD reuse its shuffle
    files. Partitioning and row order are preserved, no extra copy is stored, and files lost with
    an executor are recomputed from lineage.
    """
    spark, jdf = rows.sparkSession, rows._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )


def materialize_to_parquet(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize a wide DataFrame as Parquet so that readers can prune columns and partitions.

    The files remain in shared storage until the application exits.
    """
    parent, name = _make_unique_location(rows.sparkSession, "rows")
    parent.write(name, rows, "parquet", partition_by, keep_other_partitions=False)
    parent.discard_on_exit(name)
    return parent.read(name, rows.schema, "parquet")


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Broadcast the already materialized smaller side of a join if it is within the row limit.

    Larger inputs fall back to a shuffle join, where adaptive query execution handles skewed keys.
    """
    return (
        broadcast(rows)
        if rows.count() <= max_broadcast_rows(rows.sparkSession)
        else rows
    )


def lookup_table(rows: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join and broadcast it if it is within the row limit."""
    return broadcast_if_small(materialize(rows))
