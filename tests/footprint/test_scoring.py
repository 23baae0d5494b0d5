import tracemalloc

import numpy as np

from riskpanel.models.preprocessing import Preprocessing
from riskpanel.models.stored import Forest, Network

PREPROCESSING = Preprocessing(list("abcde"), [0.5] * 5)


def test_network_predict_does_not_materialize_full_batch_activations():
    rng = np.random.default_rng(0)
    features, hidden_weights, output_weights = (
        rng.normal(size=shape) for shape in ((10_000, 5), (5, 256), (256, 1))
    )
    network = Network(
        PREPROCESSING, [(hidden_weights, np.ones(256)), (output_weights, np.zeros(1))]
    )
    tracemalloc.start()
    try:
        predictions = network.predict(features)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    activations = np.maximum(features @ hidden_weights + 1, 0)
    np.testing.assert_allclose(
        predictions, (activations @ output_weights)[:, 0], rtol=0, atol=1e-11
    )
    assert peak_bytes < activations.nbytes / 10
