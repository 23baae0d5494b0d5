import numpy as np
import pytest

from riskpanel.models import stored
from tests.builders import make_df, model, make_stump


def test_batched_tree_traversal_includes_every_tree_vote(spark):
    thresholds = np.linspace(0, 1, 37)
    values = np.linspace(0, 1, 5000)[:, None]
    models_df = make_df(
        spark,
        "stored_models",
        [
            model(
                "steps", *(make_stump(threshold, 0.0, 1.0) for threshold in thresholds)
            )
        ],
    )
    (forest,) = stored.load_models(models_df, ["steps"], stored.Forest)
    np.testing.assert_array_equal(forest.votes(values), values > thresholds)
    np.testing.assert_array_equal(
        forest.predict(values), (values > thresholds).mean(axis=1)
    )
