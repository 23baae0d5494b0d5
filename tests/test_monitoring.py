import numpy as np
import pytest
from riskpanel.operators import calibration
from tests.builders import make_df

SCORES_SCHEMA = "model string, probability double, label int"


def reference_isotonic_fit(train_pdf, scores):
    """Fit an isotonic regression with the max-min formula and interpolate it at `scores`."""
    label_stats = train_pdf.groupby("probability").label.agg(["sum", "count"])
    cum_events, cum_counts = np.vstack([[0, 0], label_stats.cumsum()]).T
    fitted_values = np.zeros(len(label_stats))
    for start in range(len(label_stats)):
        means = (cum_events[start + 1 :] - cum_events[start]) / (
            cum_counts[start + 1 :] - cum_counts[start]
        )
        fitted_values[start:] = np.maximum(
            fitted_values[start:], np.minimum.accumulate(means[::-1])[::-1]
        )
    return np.interp(scores, label_stats.index, fitted_values)


def test_calibration_matches_hand_computed_values(spark):
    train_rows = [("m", 0.2, 0), ("m", 0.4, 1), ("m", 0.6, 0), ("m", 0.8, 1)]
    knots = calibration.fit_calibration(
        make_df(spark, SCORES_SCHEMA, train_rows), ["model"]
    )
    scores_df = make_df(
        spark,
        SCORES_SCHEMA,
        [*(("m", p) for p in (0, 0.3, 0.5, 0.75, 1)), ("other", 0.5)],
    )
    calibrated = [
        row[-1]
        for row in sorted(
            calibration.apply_calibration(scores_df, knots, ["model"]).collect()
        )
    ]
    assert calibrated == pytest.approx([0, 0.25, 0.5, 0.875, 1, None])
