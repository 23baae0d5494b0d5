"""Model serialization to and from the ``stored_models`` table, and batch inference.

The table is plain Parquet, so models from any tool can be used, and the training jobs write
the same schema. Model size depends on hyperparameters rather than data volume, so models are
shipped to every task and scoring adds no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskpanel.checks import DataCheckError, require
from riskpanel.functions.frames import with_columns
from riskpanel.functions.scalar import literal_list
from riskpanel.models.preprocessing import (
    Preprocessing,
    to_feature_matrix,
    feature_array,
)
from riskpanel.models.routing import Router, pick
from riskpanel.operators.screening import require_safe_features
from riskpanel.operators.targets import LABELS
from riskpanel.sources.tables import get_schema_ddl

# Small enough for a chunk's per-tree predictions or layer activations to fit in the CPU cache.
_ROWS_PER_CHUNK = 256


class Model(Protocol):
    """Interface for models that predict one value per row of raw features."""

    inputs: Preprocessing

    def predict(self, raw_features: np.ndarray) -> np.ndarray:
        """Return one prediction per row."""


def _score_in_chunks(
    score_fn: Callable[[np.ndarray], np.ndarray], rows: np.ndarray
) -> np.ndarray:
    scores = np.empty(len(rows))
    for start in range(0, len(rows), _ROWS_PER_CHUNK):
        chunk = slice(start, start + _ROWS_PER_CHUNK)
        scores[chunk] = score_fn(rows[chunk])
    return scores


@dataclass(frozen=True)
class Forest:
    """A tree ensemble stored as flat node arrays.

    Leaves point to themselves, so every traversal takes the same number of steps.
    """

    inputs: Preprocessing
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    probability: np.ndarray
    depth: int

    @classmethod
    def parse(cls, preprocessing: Preprocessing, trees: pa.ListArray) -> Forest:
        """Parse and validate a value of the ``trees`` column."""
        sizes = trees.value_lengths().fill_null(0).to_numpy()
        require(len(sizes) and sizes.all(), "it has no trees, or an empty one")
        nodes = pa.Table.from_struct_array(trees.flatten()).to_pandas().astype(float)
        roots = np.cumsum(sizes) - sizes
        is_split = nodes.feature.notna().to_numpy()
        child_ids = nodes[["left_node", "right_node"]].to_numpy()
        in_bounds = (child_ids >= 0) & (child_ids < sizes.repeat(sizes)[:, None])
        is_valid = (
            nodes.feature.between(0, len(preprocessing.features) - 1)
            & nodes.threshold.notna()
        )
        require(
            (in_bounds.all(axis=1) & is_valid)[is_split].all(),
            "a split is incomplete or out of range",
        )
        require(
            nodes.probability[~is_split].between(0, 1).all(),
            "a leaf is not a probability",
        )
        node_ids = np.arange(len(nodes))[:, None]
        children = np.where(
            is_split[:, None], child_ids + roots.repeat(sizes)[:, None], node_ids
        ).astype(int)
        depth, frontier = 0, roots
        while is_split[frontier].any():
            depth = depth + 1
            frontier = np.unique(children[frontier[is_split[frontier]]])
            require(depth < sizes.max(), "a tree has a cycle")
        feature = nodes.feature.fillna(0).to_numpy(int)
        threshold = nodes.threshold.to_numpy()
        probability = nodes.probability.to_numpy()
        return cls(
            preprocessing,
            roots,
            feature,
            threshold,
            children.ravel(),
            probability,
            depth,
        )

    @cached_property
    def _router(self) -> Router:
        return Router(
            self.roots, self.feature, self.threshold, self.children, self.depth
        )

    def _leaves(self, features: np.ndarray) -> np.ndarray:
        return self._router.follow(
            features.T, np.arange(len(self.feature), dtype=np.int32)
        ).T

    def predict(self, raw_features: np.ndarray) -> np.ndarray:
        """Return each row's leaf probability averaged over all trees."""
        leaves = self._leaves(self.inputs.apply(raw_features))
        return _score_in_chunks(
            lambda chunk: pick(self.probability, chunk).mean(axis=1), leaves
        )

    def votes(self, features: np.ndarray) -> np.ndarray:
        """Return the per-tree leaf probabilities for each row of preprocessed features."""
        return pick(self.probability, self._leaves(features))


@dataclass(frozen=True)
class Network:
    """A feed-forward network, stored as per-layer weights (inputs by units) and biases."""

    inputs: Preprocessing
    layers: Sequence[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def parse(
        cls, preprocessing: Preprocessing, stored_layers: list[list[dict]]
    ) -> Network:
        """Parse and validate a value of the ``layers`` column."""
        width, layers = len(preprocessing.features), []
        for units in stored_layers:
            shapes_match = units and all(
                len(unit["weights"] or ()) == width for unit in units
            )
            require(shapes_match, "its layer sizes do not fit")
            weights = np.array([unit["weights"] for unit in units], float).T
            biases = np.array([unit["bias"] for unit in units], float)
            require(
                np.isfinite(weights).all() and np.isfinite(biases).all(),
                "a weight is missing",
            )
            layers.append((weights, biases))
            width = len(units)
        require(layers and width == 1, "its last layer does not have exactly one unit")
        return cls(preprocessing, layers)

    def predict(self, raw_features: np.ndarray) -> np.ndarray:
        """Return each row's logit. Hidden layers use ReLU activation."""
        return _score_in_chunks(self._logits, raw_features)

    def _logits(self, raw_features: np.ndarray) -> np.ndarray:
        activations = self.inputs.apply(raw_features)
        for weights, biases in self.layers[:-1]:
            activations = activations @ weights
            activations += biases
            np.maximum(activations, 0, out=activations)
        weights, biases = self.layers[-1]
        return (activations @ weights + biases)[:, 0]


def _parse_model(record: pa.StructScalar) -> Forest | Network:
    params = {
        name: record[name].as_py() for name in ("fill_values", "centers", "scales")
    }
    preprocessing = Preprocessing(record["features"].as_py(), **params)
    used_params = (
        params.values()
        if preprocessing.centers or preprocessing.scales
        else [preprocessing.fill_values]
    )
    all_finite = all(
        np.isfinite(np.array(values, float)).all() for values in used_params
    )
    lengths_match = preprocessing.features and all(
        len(values) == len(preprocessing.features) for values in used_params
    )
    require(
        lengths_match and all_finite and all(preprocessing.scales),
        "it needs one value per feature",
    )
    if layers := record["layers"].as_py():
        return Network.parse(preprocessing, layers)
    return Forest.parse(preprocessing, record["trees"].values)


def load_models(table: DataFrame, names: Sequence[str], model_type: type) -> list:
    """Load models by name from a ``stored_models`` table. Raises if any is missing or malformed."""
    arrow_table = table.where(f"model_name IN ({literal_list(names)})").toArrow()
    records = {
        record["model_name"].as_py(): record for record in arrow_table.to_struct_array()
    }
    models = []
    for name in names:
        require(name in records, f"the model {name} is absent")
        try:
            models.append(_parse_model(records[name]))
            require(
                isinstance(models[-1], model_type),
                f"it is not a {model_type.__name__.lower()}",
            )
        except DataCheckError as exc:
            raise DataCheckError(f"the model {name} is malformed: {exc}") from None
    return models


def load_production_forests(table: DataFrame) -> dict[str, Forest]:
    """Load ``outperform_forest`` and ``downside_forest``, keyed by target."""
    return dict(
        zip(
            LABELS,
            load_models(table, [f"{target}_forest" for target in LABELS], Forest),
        )
    )


def build_model_row(
    spark: SparkSession,
    name: str,
    preprocessing: Preprocessing,
    layers: Sequence = (),
    trees: pa.ListArray | None = None,
) -> DataFrame:
    """Serialize a network's layers or a forest's trees as one ``stored_models`` row."""
    stored_layers = [
        [
            {"bias": bias, "weights": row}
            for row, bias in zip(weights.T.tolist(), biases.tolist())
        ]
        for weights, biases in layers
    ]
    record = {
        "model_name": name,
        **asdict(preprocessing),
        "trees": [],
        "layers": stored_layers,
    }
    schema = StructType.fromDDL(get_schema_ddl("stored_models"))
    row = pa.Table.from_pylist([record], to_arrow_schema(schema))
    if trees is not None:
        forest = pa.ListArray.from_arrays([0, len(trees)], trees).cast(
            row["trees"].type
        )
        row = row.set_column(row.column_names.index("trees"), "trees", forest)
    return spark.createDataFrame(row)


def get_common_features(models: Iterable[Model]) -> list[str]:
    """Return the ordered feature list shared by the models. Raises if their lists differ."""
    features, *others = (list(model.inputs.features) for model in models)
    require(
        all(other == features for other in others), "the models' feature lists differ"
    )
    return features


def add_predictions(df: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Add a prediction column per model and ``missing_model_feature_count``, using one Arrow UDF.

    Raises if the models' feature lists differ, or if a feature is missing or is an outcome column.
    """
    features = get_common_features(models.values())
    require_safe_features(df, features)
    output_types = {
        **dict.fromkeys(models, "double"),
        "missing_model_feature_count": "int",
    }

    @arrow_udf(", ".join(f"{name} {dtype}" for name, dtype in output_types.items()))
    def predict(feature_arrays: pa.Array) -> pa.Array:
        raw_features = to_feature_matrix(feature_arrays, len(features))
        predictions = [model.predict(raw_features) for model in models.values()]
        missing_counts = np.isnan(raw_features).sum(axis=1, dtype=np.int32)
        return pa.StructArray.from_arrays(
            [*predictions, missing_counts], list(output_types)
        )

    scored_df = df.withColumn("_results", predict(feature_array(features)))
    return with_columns(
        scored_df, {name: f"_results.{name}" for name in output_types}
    ).drop("_results")


def add_probabilities(df: DataFrame, forests: Mapping[str, Forest]) -> DataFrame:
    """Add ``<target>_probability`` for each forest. A value outside [0, 1] fails the query."""
    models = {f"{target}_probability": forest for target, forest in forests.items()}
    range_checks = {
        name: f"IF({name} BETWEEN 0 AND 1, {name}, raise_error('{name} is outside [0, 1]'))"
        for name in models
    }
    return with_columns(add_predictions(df, models), range_checks)


def sigmoid(logit: str) -> str:
    """Return a SQL expression that converts a logit to a probability."""
    return f"1 / (1 + exp(-{logit}))"
