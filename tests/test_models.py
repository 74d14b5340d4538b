"""Model tests and NumPy baselines for evaluation on held-out rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulsegrid.operators import regression
from pulsegrid.plans import products
from pulsegrid.sources.dataset import Dataset
from pulsegrid.sources.tables import read_table
from tests.rows import shot, site, table

PROFILE_COLUMNS = list(regression.PROFILE)
HAS_PROFILE = " AND ".join(
    f"{name} BETWEEN -21300 AND 21300" for name in PROFILE_COLUMNS
)


def design_matrix(pdf, columns):
    return np.column_stack([np.ones(len(pdf)), pdf[columns].to_numpy(float)])


def rmse(errors):
    return np.sqrt(np.mean(np.square(errors)))


def linear_regression_rmse(train, test, columns, label):
    weights = np.linalg.lstsq(
        design_matrix(train, columns), train[label].to_numpy(float)
    )[0]
    return rmse(design_matrix(test, columns) @ weights - test[label].to_numpy(float))


def log_loss(probabilities, labels):
    return -np.mean(
        np.log(np.where(labels.astype(bool), probabilities, 1 - probabilities))
    )


def test_fewer_profiles_than_clusters_yields_empty_clusters(spark, tmp_path):
    shots = table(
        spark,
        "shots",
        [
            shot(1, 1, **dict.fromkeys(PROFILE_COLUMNS, height))
            for height in (100, 100, 9000)
        ],
    )
    classes = products.write_structure_classes(shots, str(tmp_path)).toPandas()
    assert sorted(classes.n_shots) == [
        0,
        0,
        0,
        1,
        2,
    ] and classes.cost.sum() == pytest.approx(0)
    assert Dataset(spark, str(tmp_path)).read("labels").count() == 3


def test_held_out_cover_does_not_leak_into_training(spark, small_dir):
    def collect_predictions(df):
        return sorted(regression.impute_cover(df).select("predicted_cover").collect())

    shots = read_table(spark, small_dir, "shots")
    perturbed_df = shots.withColumn(
        "cover", F.expr("IF(delta_time % 5 = 0, 1S, cover)")
    )
    np.testing.assert_allclose(
        collect_predictions(shots), collect_predictions(perturbed_df), atol=1e-6
    )


@pytest.mark.parametrize("flags", [[], [True, True]])
def test_classifier_returns_probabilities_for_empty_or_single_class_training_set(
    spark, flags
):
    rows = [
        shot(1, 1, 1, sensitivity=9700, night_flag=True, l2b_quality_flag=flag)
        for flag in (*flags, None)
    ]
    (prediction,) = regression.classify_quality(table(spark, "shots", rows)).collect()
    assert 0 < prediction.probability < 1


def test_saved_biomass_model_scores_all_good_quality_shots(spark, tmp_path):
    shots = table(spark, "shots", [shot(n, 0, rh95=5000 * n) for n in (1, 2, 3)])
    sites = table(
        spark, "sites", [site(1.0, 0.0, biomass=60.0), site(2.0, 0.0, biomass=110.0)]
    )
    products.write_biomass(shots, sites, str(tmp_path))
    dataset = Dataset(spark, str(tmp_path))
    model = regression.LinearModel.from_frame(dataset.read("model"))
    assert (model.intercept, model.weights["rh95"]) == pytest.approx((10, 100))
    grid = {row.cell_x: row.mean_biomass for row in dataset.read("grid").collect()}
    assert grid == pytest.approx({10: 60, 20: 110, 30: 160})
