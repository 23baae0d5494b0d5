"""Impute and standardise model inputs using statistics from the training set only."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskpanel.functions.frames import Formulas
from riskpanel.functions.scalar import literal
from riskpanel.operators.quantiles import compute_column_medians


@dataclass(frozen=True)
class Preprocessing:
    """A model's ordered features, their imputation values, and optional centres and scales."""

    features: Sequence[str]
    fill_values: Sequence[float]
    centers: Sequence[float] = ()
    scales: Sequence[float] = ()

    @classmethod
    def fit(
        cls, train_df: DataFrame, features: Sequence[str], scaled: bool
    ) -> Preprocessing:
        """Compute exact medians for imputation and, if ``scaled``, standardisation statistics.

        These are the mean and population standard deviation after imputation. An all-null feature
        is imputed with 0, and a constant feature gets a scale of 1.
        """
        medians = compute_column_medians(train_df, features)
        imputer = cls(list(features), [medians.get(name, 0.0) for name in features])
        if not scaled:
            return imputer
        # Centre on the median first so that a constant feature has exactly zero variance.
        centered = replace(
            imputer, centers=imputer.fill_values, scales=[1.0] * len(features)
        )
        if not medians:
            return centered
        summary = Summarizer.metrics("count", "mean", "variance").summary(
            centered.vector()
        )
        count, means, variances = train_df.select(summary).first()[0]
        centers = means.toArray() + centered.centers
        pop_variances = variances.toArray() * (1 - 1 / count)
        scales = np.where(pop_variances > 0, np.sqrt(pop_variances), 1.0)
        return replace(imputer, centers=centers.tolist(), scales=scales.tolist())

    def formulas(self) -> Formulas:
        """Return a SQL expression for each preprocessed feature."""
        exprs = [
            f"coalesce(double(`{name}`), {literal(fill_value)})"
            for name, fill_value in zip(self.features, self.fill_values)
        ]
        if self.centers:
            scaling_terms = zip(
                exprs, map(literal, self.centers), map(literal, self.scales)
            )
            exprs = [
                f"({expr} - ({center})) / {scale}"
                for expr, center, scale in scaling_terms
            ]
        return dict(zip(self.features, exprs))

    def vector(self) -> Column:
        """Assemble the preprocessed features into the ``features`` vector column MLlib expects."""
        values = F.expr(f"array({', '.join(self.formulas().values())})")
        return array_to_vector(values).alias("features")

    def apply(self, raw: np.ndarray) -> np.ndarray:
        """Preprocess a matrix of raw features, in which NaN represents null."""
        imputed = np.where(np.isnan(raw), self.fill_values, raw)
        return (imputed - self.centers) / self.scales if self.centers else imputed


def feature_array(features: Sequence[str]) -> Column:
    """Pack the raw features into one array column, so they transfer to Python as a single buffer."""
    return F.expr(f"array({', '.join(f'double(`{name}`)' for name in features)})")


def to_feature_matrix(arrays: pa.ListArray, width: int) -> np.ndarray:
    """Convert a batch of :func:`feature_array` values to a matrix, with NaN for null."""
    return arrays.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
