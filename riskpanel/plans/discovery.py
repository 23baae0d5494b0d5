"""Jobs that map exchange indices to vendor tickers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskpanel.functions.scalar import literal_list
from riskpanel.operators import matching
from riskpanel.plans.ingest import INDICES_CHECKED_FROM
from riskpanel.session import run_in_parallel
from riskpanel.sources.quotes import parse_quotes
from riskpanel.sources.tables import read_table, read_tables
from riskpanel.sources.workspace import prepare_job_folder, materialize

__all__ = [
    "classify_indices",
    "index_name_variants",
    "normalize_quotes",
    "top_candidates",
    "index_discovery",
]


def classify_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the exchange's index names and categorise them by keyword."""
    return matching.categorize(
        matching.extract_index_names(read_table(spark, data_dir, "index_master"))
    )


def index_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the vendor search queries for each index name."""
    index_names = matching.extract_index_names(
        read_table(spark, data_dir, "index_master")
    )
    return matching.build_search_queries(index_names)


def normalize_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the vendor's raw search results into candidate records."""
    return parse_quotes(read_table(spark, data_dir, "search_hits"))


def top_candidates(
    spark: SparkSession, data_dir: str, *, per_index: int = 5
) -> DataFrame:
    """Score vendor symbols against each index name and return the top ``per_index`` candidates."""
    scored = matching.score_candidates(normalize_quotes(spark, data_dir))
    candidate_columns = (
        f"candidate_{name}"
        for name in ("rank", "symbol", "shortname", "longname", "score")
    )
    return matching.select_top_candidates(scored, per_index).select(
        "index_name", *candidate_columns, "hit_id"
    )


def index_discovery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    per_index: int = 3,
    core_names: Sequence[str] = (),
) -> DataFrame:
    """Match each index to its highest-scoring shortlisted candidate that has price history.

    Writes the categorised index list, all scored candidates, the history check results for the
    shortlist and the best matches. If ``core_names`` is given, also writes the subset of matches
    for those indices.
    """
    index_master, search_hits, index_bars = read_tables(
        spark, data_dir, "index_master", "search_hits", "index_bars"
    )
    categories, candidates = run_in_parallel(
        spark,
        lambda: materialize(
            matching.categorize(matching.extract_index_names(index_master))
        ),
        lambda: materialize(matching.score_candidates(parse_quotes(search_hits))),
    )
    shortlist = matching.select_top_candidates(candidates, per_index)
    history_checks = materialize(
        matching.check_history(shortlist, index_bars, INDICES_CHECKED_FROM)
    )
    matches = materialize(matching.select_best_matches(history_checks, categories))
    reports = {
        "index_master": categories,
        "scored_candidates": candidates,
        "discovery_report": history_checks,
        "best_matches": matches,
    }
    if core_names:
        reports["core_matches"] = matches.filter(
            f"index_name IN ({literal_list(core_names)})"
        )
    prepare_job_folder(spark, "index_discovery", output_dir).write_reports(reports)
    return matches
