"""Supervised models that predict missing canopy cover, missing quality flags, and biomass from shots.

Models are fitted with Spark ML on all training rows. Their coefficients are then converted to a column expression,
so scoring runs as part of the scan.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.functions.columns import all_of, clamp, is_false_or_null
from pulsegrid.functions.grid import cell_columns, is_valid_position
from pulsegrid.functions.measures import (
    decode_field,
    is_quality_shot,
    is_power_beam,
    is_valid_height,
)
from pulsegrid.operators.proximity import points_in_discs
from pulsegrid.staging import materialize

PROFILE = ("rh25", "rh50", "rh75", "rh95")

# Hold out one in this many acquisition seconds or site lists. Splitting by group rather than by row
# prevents leakage from near-identical neighbours appearing in both the train and test sets.
HOLDOUT_MODULUS = 5

_MIN_PROBABILITY = 1e-9

Features = Mapping[str, Column]


@dataclass(frozen=True)
class LinearModel:
    intercept: float
    weights: Mapping[str, float]

    def score(self, features: Features) -> Column:
        return sum(
            (features[name] * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        coefficients = {"intercept": self.intercept, **self.weights}
        return spark.range(0, 1, 1, 1).select(
            *(F.lit(value).alias(name) for name, value in coefficients.items())
        )

    @classmethod
    def from_frame(cls, df: DataFrame) -> LinearModel:
        coefficients = df.first().asDict()
        return cls(coefficients.pop("intercept"), coefficients)


def fit(
    estimator: LinearRegression | LogisticRegression,
    df: DataFrame,
    features: Features,
    label: Column,
) -> LinearModel:
    """Fit a model with an intercept. If ``df`` is empty, return a model that always scores 0."""
    columns = {**features, "label": label}
    training = df.select(
        *(value.cast("double").alias(name) for name, value in columns.items())
    )
    if training.isEmpty():
        return LinearModel(0.0, {})
    fitted = estimator.fit(
        VectorAssembler(inputCols=list(features), outputCol="features").transform(
            training
        )
    )
    return LinearModel(
        fitted.intercept, dict(zip(features, fitted.coefficients.toArray().tolist()))
    )


def has_profile() -> Column:
    return all_of(map(is_valid_height, PROFILE))


def impute_cover(points: DataFrame) -> DataFrame:
    """Predict canopy cover from the height profile for shots missing cover (``filled``) or held out (``test``).

    Cover saturates as trees get taller, so the features include each height and its square.
    """
    heights = {name: decode_field(name) for name in PROFILE}
    features = {
        **heights,
        **{f"{name}_squared": height * height for name, height in heights.items()},
    }
    cover = decode_field("cover")
    shots = points.where(has_profile()).withColumn(
        "role", _assign_split(cover.isNull(), "filled", "delta_time")
    )
    model = fit(
        LinearRegression(solver="normal"),
        shots.where(_is_training_row()),
        features,
        cover,
    )
    predicted = clamp(model.score(features), 0.0, 100.0)
    return shots.where(~_is_training_row()).withColumns(
        {"cover": cover, "predicted_cover": predicted}
    )


def classify_quality(points: DataFrame) -> DataFrame:
    """Predict the ``probability`` that unflagged (``scored``) and held-out (``test``) shots pass canopy screening."""
    features = {
        "rh95": decode_field("rh95"),
        "sensitivity": decode_field("sensitivity"),
        "night": F.col("night_flag").cast("double"),
        "power_beam": is_power_beam().cast("double"),
    }
    label = F.col("l2b_quality_flag")
    has_features = (
        is_valid_height()
        & features["sensitivity"].isNotNull()
        & features["night"].isNotNull()
    )
    shots = points.where(has_features).withColumn(
        "role", _assign_split(label.isNull(), "scored", "delta_time")
    )
    model = fit(
        LogisticRegression(tol=1e-5), shots.where(_is_training_row()), features, label
    )
    probability = clamp(
        1 / (1 + F.exp(-model.score(features))), _MIN_PROBABILITY, 1 - _MIN_PROBABILITY
    )
    return shots.where(~_is_training_row()).withColumn("probability", probability)


def build_field_plots(
    points: DataFrame, sites: DataFrame, radius: float = 0.002
) -> DataFrame:
    """Return sites that have quality shots within ``radius``, with the mean shot height and the split ``role``."""
    discs = sites.where(is_valid_position("lon", "lat")).select(
        "site_id", "list_id", "biomass", "lon", "lat"
    )
    pairs = points_in_discs(
        points.where(is_quality_shot()), discs.withColumn("radius_deg", F.lit(radius))
    )
    plots = pairs.groupBy("site_id", "list_id", "biomass").agg(
        F.count("*").alias("n_shots"), F.avg(decode_field("rh95")).alias("mean_rh95")
    )
    is_unlabelled = is_false_or_null(F.col("biomass") >= 0) | F.isnan("biomass")
    return materialize(
        plots.withColumn("role", _assign_split(is_unlabelled, "unlabelled", "list_id"))
    )


def calibrate_biomass(plots: DataFrame) -> LinearModel:
    """Regress biomass on height. The model is linear, so it applies to both single shots and plot means."""
    training = plots.where(_is_training_row() & (F.col("biomass") < math.inf))
    return fit(
        LinearRegression(solver="normal"),
        training,
        {"rh95": F.col("mean_rh95")},
        F.col("biomass"),
    )


def predicted_biomass(model: LinearModel, height: Column) -> Column:
    return F.greatest(model.score({"rh95": height}), F.lit(0.0))


def predict_biomass_grid(
    points: DataFrame, model: LinearModel, cell_size: float = 0.1
) -> DataFrame:
    """Compute the mean predicted biomass of the quality shots in each cell."""
    return (
        points.where(is_quality_shot())
        .groupBy(*cell_columns(cell_size))
        .agg(
            F.count("*").alias("n_shots"),
            F.avg(predicted_biomass(model, decode_field("rh95"))).alias("mean_biomass"),
        )
    )


def _assign_split(
    is_unlabelled: Column, unlabelled_role: str, split_key: str
) -> Column:
    return (
        F.when(is_unlabelled, unlabelled_role)
        .when(F.col(split_key) % HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )


def _is_training_row() -> Column:
    return F.col("role") == "train"
