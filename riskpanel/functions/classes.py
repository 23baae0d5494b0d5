"""Classification rules that map ranks and probabilities to tiers, risk groups and classes."""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction

from riskpanel.functions.scalar import case_when, literal

UNRANKED = "Limited Confidence"
UNCLASSIFIED = "Limited Confidence - Review"
NO_BAND = "Unavailable"

# Rank groups, mapped to their upper bound as a cumulative fraction of the ranked stocks.
OPPORTUNITY_TIERS = {
    "High Opportunity": Fraction(1, 5),
    "Moderate Opportunity": Fraction(1, 2),
    "Low Opportunity": Fraction(1),
}
RISK_QUINTILES = {
    "Q1 — Highest Risk": Fraction(1, 5),
    "Q2 — High Risk": Fraction(2, 5),
    "Q3 — Medium Risk": Fraction(3, 5),
    "Q4 — Lower Risk": Fraction(4, 5),
    "Q5 — Lowest Risk": Fraction(1),
}
HIGHER_RELATIVE = "Higher Relative Risk"
LOWER_RELATIVE = "Lower Relative Risk"
RISK_HALVES = {HIGHER_RELATIVE: Fraction(1, 2), LOWER_RELATIVE: Fraction(1)}

# Fixed risk bands, mapped to their inclusive lower bound on downside probability.
RISK_BANDS = {
    "Low Risk": 0.0,
    "Watch Risk": 0.40,
    "High Risk": 0.47,
    "Very High Risk": 0.51,
}
HIGHER_BAND = "Higher Fixed-Band Risk"
LOWER_BAND = "Lower Fixed-Band Risk"

# Opportunity tier -> (lower-risk class, higher-risk class).
CLASSES_BY_TIER = {
    "High Opportunity": ("Attractive Risk-Reward", "High Opportunity / High Risk"),
    "Moderate Opportunity": ("Balanced Opportunity", "Caution"),
    "Low Opportunity": ("Low Opportunity / Lower Risk", "Unfavourable Risk-Reward"),
}
CLASS_NAMES = tuple(name for pair in CLASSES_BY_TIER.values() for name in pair)
BEST_CLASS, RISKY_OPPORTUNITY = CLASSES_BY_TIER["High Opportunity"]


def rank_cutoff(fraction: Fraction, size: str, round_up: bool = True) -> str:
    """Return the cutoff rank ``fraction * size``: its ceiling if ``round_up``, else its floor."""
    offset = fraction.denominator - 1 if round_up else 0
    return f"({fraction.numerator} * {size} + {offset}) div {fraction.denominator}"


def rank_group(
    groups: Mapping[str, Fraction], rank: str, size: str, round_up: bool = True
) -> str:
    """Map a rank to its group using exact integer arithmetic."""
    cutoffs = {
        name: rank_cutoff(fraction, size, round_up) for name, fraction in groups.items()
    }
    return case_when(
        {name: f"{rank} <= {cutoff}" for name, cutoff in cutoffs.items()}, UNRANKED
    )


def quintile_label(rank: str, size: str) -> str:
    """Return the quintile label, ``Q1`` to ``Q5``, for ``rank / size``."""
    return f"concat('Q', (5L * {rank} + {size} - 1) div {size})"


def risk_band(probability: str) -> str:
    """Map a downside probability to its fixed risk band."""
    lowest, *higher = RISK_BANDS
    rules = {
        name: f"{probability} >= {literal(RISK_BANDS[name])}"
        for name in reversed(higher)
    }
    return case_when({NO_BAND: f"nanvl({probability}, NULL) IS NULL", **rules}, lowest)


def combined_class(tier: str, is_higher_risk: str) -> str:
    """Map an opportunity tier and a higher-risk condition to the combined class."""
    cases = " ".join(
        f"WHEN {literal(name)} THEN IF({is_higher_risk}, {literal(higher)}, {literal(lower)})"
        for name, (lower, higher) in CLASSES_BY_TIER.items()
    )
    return f"CASE {tier} {cases} ELSE {literal(UNCLASSIFIED)} END"


def get_classification_rules() -> dict[str, dict[str, float]]:
    """Return the classification thresholds to record in a run's metadata."""
    groups = {
        "tier_ends": OPPORTUNITY_TIERS,
        "quintile_ends": RISK_QUINTILES,
        "half_ends": RISK_HALVES,
    }
    cutoffs = {
        key: {name: float(bound) for name, bound in bounds.items()}
        for key, bounds in groups.items()
    }
    return {**cutoffs, "band_starts": RISK_BANDS}
