"""Streaming job for the risk board, which holds the latest date's stock ranks and classes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskpanel.functions.frames import first_per_key
from riskpanel.functions.scalar import literal
from riskpanel.operators import ranking
from riskpanel.operators.scores import (
    PRODUCTION_MODEL,
    SCORE_KEY,
    filter_known_targets,
    get_production_scores,
)
from riskpanel.sources.folder import Folder
from riskpanel.sources.stored_table import StoredTable
from riskpanel.sources.tables import stream_table
from riskpanel.sources.workspace import prepare_job_folder
from riskpanel.streaming.runner import run_stream

__all__ = ["stream_risk_board"]

BOARD_SCHEMA = (
    "yf_ticker string, date date, outperform_probability double, downside_probability double,"
    " prediction_ready boolean, outperform_rank int, downside_risk_rank int,"
    " opportunity_tier string, downside_risk_quintile string, relative_downside_risk string,"
    " downside_risk_band string, v2_class string"
)


def stream_risk_board(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the latest date's ranks and classes as new and updated scores arrive.

    The latest date never decreases, so only its scores are retained between micro-batches.
    """
    scores = stream_table(spark, data_dir, "model_scores", files_per_batch)
    stream = filter_known_targets(scores).select(
        *SCORE_KEY, "score_id", PRODUCTION_MODEL
    )
    job_folder = prepare_job_folder(spark, "stream_risk_board", output_dir)
    latest_scores_table = StoredTable(job_folder / "newest_scores", stream.schema)
    board_table = StoredTable(job_folder / "board", BOARD_SCHEMA)

    def process_batch(batch: DataFrame, _batch_id: int, scratch: Folder) -> None:
        combined_scores = latest_scores_table.read().unionByName(batch)
        (latest_date,) = combined_scores.selectExpr("max(date)").first()
        latest_date_scores = combined_scores.filter(f"date = {literal(latest_date)}")
        current_scores = scratch.store(
            "current", first_per_key(latest_date_scores, SCORE_KEY, "score_id DESC")
        )
        latest_scores_table.replace(current_scores)
        ranked_scores = scratch.store(
            "ranked", ranking.rank_stocks(get_production_scores(current_scores))
        )
        board_table.replace(ranking.classify(ranked_scores))

    run_stream(stream, job_folder, process_batch, every)
    return board_table.read()
