"""Cross-sectional ranking, classification and shortlisting of scored stocks.

These functions are shared by the snapshot, the backtests and the live board.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from riskpanel.checks import require_empty
from riskpanel.functions import classes
from riskpanel.functions.frames import (
    add_columns_in_steps,
    aggregate,
    project,
    with_columns,
)
from riskpanel.functions.scalar import case_when, literal, percent, probability_or_null
from riskpanel.operators.ordering import add_ranks
from riskpanel.sources.workspace import materialize

# Maps each rank column to the probability column it sorts by, in descending order.
RANK_TO_PROBABILITY = {
    "outperform_rank": "outperform_probability",
    "downside_risk_rank": "downside_probability",
}
PROBABILITY_COLUMNS = tuple(RANK_TO_PROBABILITY.values())

_RANK_GROUP_SPECS = {
    "opportunity_tier": (classes.OPPORTUNITY_TIERS, "outperform_rank"),
    "downside_risk_quintile": (classes.RISK_QUINTILES, "downside_risk_rank"),
    "relative_downside_risk": (classes.RISK_HALVES, "downside_risk_rank"),
}
RANK_GROUP_COLUMNS = tuple(_RANK_GROUP_SPECS)


def rank_stocks(
    scored_df: DataFrame, group_cols: Sequence[str] = ("date",)
) -> DataFrame:
    """Rank each group's ``prediction_ready`` rows by both probabilities, breaking ties by ticker.

    Adds the two ranks and ``ready_count``, all null for rows that are not ready.
    """
    sort_orders = {
        rank: [desc(probability), "yf_ticker"]
        for rank, probability in RANK_TO_PROBABILITY.items()
    }
    ranked_df = add_ranks(
        materialize(scored_df),
        [*group_cols, "prediction_ready"],
        sort_orders,
        "ready_count",
    )
    exprs = {
        **{rank: f"int({rank})" for rank in RANK_TO_PROBABILITY},
        "ready_count": "ready_count",
    }
    return with_columns(
        ranked_df,
        {name: f"IF(prediction_ready, {expr}, NULL)" for name, expr in exprs.items()},
    )


def classify(ranked_df: DataFrame, generous_tiers: bool = True) -> DataFrame:
    """Add the rank groups, the fixed risk bands and both classifications.

    ``v1_class`` derives risk from fixed probability bands, ``v2_class`` from the daily ranks.
    Opportunity tier cutoffs are rounded up, or down if ``generous_tiers`` is false.
    """
    rank_group_exprs = {
        name: classes.rank_group(
            fractions, rank, "ready_count", generous_tiers or name != "opportunity_tier"
        )
        for name, (fractions, rank) in _RANK_GROUP_SPECS.items()
    }
    broad_band_conditions = {
        classes.UNRANKED: "NOT prediction_ready",
        classes.HIGHER_BAND: f"downside_probability >= {literal(classes.RISK_BANDS['High Risk'])}",
    }
    high_risk_by_band = f"fixed_band_broad_risk = {literal(classes.HIGHER_BAND)}"
    high_risk_by_rank = f"relative_downside_risk = {literal(classes.HIGHER_RELATIVE)}"
    steps = [
        {
            **rank_group_exprs,
            "downside_risk_band": classes.risk_band("downside_probability"),
            "fixed_band_broad_risk": case_when(
                broad_band_conditions, classes.LOWER_BAND
            ),
        },
        {
            "v1_class": classes.combined_class("opportunity_tier", high_risk_by_band),
            "v2_class": classes.combined_class("opportunity_tier", high_risk_by_rank),
        },
        {
            "risk_method_agreement": "IF(v1_class = v2_class, 'Agree', 'Disagree')",
            "classification_changed": "v1_class <> v2_class",
        },
    ]
    return add_columns_in_steps(ranked_df, steps)


def _is_permutation(rank_col: str) -> str:
    """Return a SQL aggregate checking that only ready rows are ranked, with ranks 1 to n.

    The XOR of ``hash(r) ^ hash(r - 1)`` telescopes to ``hash(n) ^ hash(0)`` only when every
    rank occurs exactly once, so the check avoids shuffling the ranks.
    """
    ready_count = "count_if(prediction_ready)"
    checksum = f"bit_xor(xxhash64(bigint({rank_col})) ^ xxhash64({rank_col} - 1L))"
    ranked_iff_ready = f"bool_and(prediction_ready = ({rank_col} IS NOT NULL))"
    return f"{ranked_iff_ready} AND {checksum} = xxhash64({ready_count}) ^ xxhash64(0L)"


def build_cross_section_report(
    classified_df: DataFrame, group_cols: Sequence[str] = ("date",)
) -> DataFrame:
    """Check each group for valid probabilities, ranks 1 to n and the expected rank group sizes."""
    ready_count = "count_if(prediction_ready)"
    size_checks = []
    for column, (fractions, _) in _RANK_GROUP_SPECS.items():
        start = "0"
        for name, fraction in fractions.items():
            end = classes.rank_cutoff(fraction, ready_count)
            size_checks.append(
                f"count_if({column} = {literal(name)}) = {end} - {start}"
            )
            start = end
    is_valid = " AND ".join(
        f"{probability_or_null(name)} IS NOT NULL" for name in PROBABILITY_COLUMNS
    )
    checks = {
        "probabilities_valid": f"bool_and(NOT prediction_ready OR {is_valid})",
        "ranks_complete": " AND ".join(
            _is_permutation(rank) for rank in RANK_TO_PROBABILITY
        ),
        "group_sizes_match": " AND ".join(size_checks),
    }
    report_df = aggregate(
        classified_df,
        group_cols,
        {"stocks": "count(*)", "ready_stocks": ready_count, **checks},
    )
    return with_columns(report_df, {"passed": " AND ".join(checks)})


def require_valid_ranks(
    classified_df: DataFrame, group_cols: Sequence[str] = ("date",)
) -> None:
    """Raise if any group fails the checks in :func:`build_cross_section_report`."""
    failed_df = build_cross_section_report(classified_df, group_cols).filter(
        "NOT passed"
    )
    require_empty(
        failed_df,
        "ready stocks lack valid probabilities, unique ranks or the right groups",
    )


def count_class_transitions(classified_df: DataFrame) -> DataFrame:
    """Count ready rows by fixed-band and rank-based class, with totals labelled ``All``."""
    class_cols = ["v1_class", "v2_class"]
    counts_df = aggregate(
        classified_df.filter("prediction_ready"), class_cols, {"stocks": "count(*)"}
    )
    cube_df = counts_df.cube(*class_cols).agg(F.sum("stocks").alias("observations"))
    return with_columns(
        cube_df, {name: f"coalesce({name}, 'All')" for name in class_cols}
    )


def count_labels(classified_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return the count and percentage of stocks with each label, per date and dimension."""
    grouped_df = aggregate(classified_df, ["date", *dimensions], {"stocks": "count(*)"})
    long_df = grouped_df.unpivot(
        ["date", "stocks"], list(dimensions), "dimension", "label"
    )
    counts_df = aggregate(
        long_df, ["date", "dimension", "label"], {"stock_count": "sum(stocks)"}
    )
    daily_total = "sum(stock_count) OVER (PARTITION BY date, dimension)"
    return with_columns(counts_df, {"pct": percent("stock_count", daily_total)})


def build_daily_shortlists(classified_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Build the shortlists for each date, with consecutive positions starting at 1."""
    list_specs = {
        "top_opportunity": (f"outperform_rank <= {top_n}", "outperform_rank"),
        "top_risk": (f"downside_risk_rank <= {top_n}", "downside_risk_rank"),
        "attractive": (f"v2_class = {literal(classes.BEST_CLASS)}", "outperform_rank"),
        "high_opportunity_high_risk": (
            f"v2_class = {literal(classes.RISKY_OPPORTUNITY)}",
            "outperform_rank",
        ),
        "class_changed": ("classification_changed", "outperform_rank"),
    }
    detail_cols = ("yf_ticker", *PROBABILITY_COLUMNS, "v2_class")
    rank_exprs = {
        name: f"IF({condition}, {rank}, NULL)"
        for name, (condition, rank) in list_specs.items()
    }
    entries_df = (
        project(classified_df, ["date", *detail_cols], rank_exprs)
        .unpivot(["date", *detail_cols], list(rank_exprs), "list_name", "stock_rank")
        .filter("stock_rank IS NOT NULL")
    )
    ranked_df = add_ranks(
        materialize(entries_df), ["date", "list_name"], {"place": ["stock_rank"]}
    )
    return ranked_df.selectExpr(
        "date", "list_name", "int(place) AS list_position", *detail_cols
    )
