"""Test the rating models against NumPy on the full dataset and for accuracy on held-out products."""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pytest
from pyspark import SparkContext

from formulint.models import evaluation, features, linear, propensity, training, trees
from formulint.models.features import FEATURES, CategoryCodes
from formulint.models.scoring import RatingModel
from formulint.models.training import Experiment
from formulint.operators.catalogs import A
from formulint.plans import modelling
from formulint.plans.folders import Inputs
from formulint.sources.schemas import SCORING_INPUT
from tests.helpers import (
    assert_rows_equal,
    dicts,
    make_df,
    pooled_t_statistic,
    make_products_df,
    two_sided_p_value,
)


def generate_nonlinear_products(num_rows, **overrides):
    """Generate products whose rating is a nonlinear function of price and risk."""
    rng = np.random.default_rng(7)
    rows = []
    for _ in range(num_rows):
        price = float(rng.integers(5, 200))
        restricted_count = int(rng.integers(0, 6))
        rating = (
            3
            + 0.8 * (60 < price < 120)
            + 0.3 * (restricted_count % 2)
            + rng.normal(0, 0.1)
        )
        row = {
            "price_usd": price,
            "restricted_ingredient_count": restricted_count,
            "cmr_count": int(restricted_count > 3),
            "product_type": str(rng.choice(["Hair", "Men", "Gifts"])),
            "brand_name": f"Brand {rng.integers(0, 70)}",
            "rating": float(rating),
        }
        rows.append(row | overrides)
    return rows


@pytest.fixture(scope="module")
def planted(spark):
    return Experiment(make_products_df(spark, "a", generate_nonlinear_products(1200)))


@pytest.fixture(
    scope="module", params=["catalog", "collinear", "fewer rows than features"]
)
def experiment(request, spark, medium_data):
    if request.param == "catalog":
        return Experiment(Inputs(spark, medium_data).products(A))
    collinear_rows = generate_nonlinear_products(
        203, price_usd=0.1, product_type="Hair"
    )
    rows = (
        collinear_rows
        if request.param == "collinear"
        else generate_nonlinear_products(12)
    )
    return Experiment(make_products_df(spark, "a", rows).repartition(3))


def collect_arrays(experiment):
    features_pdf = experiment.table.toPandas().sort_values("product_id")
    is_training = (features_pdf.split == "train").to_numpy()
    return (
        features_pdf[list(FEATURES)].to_numpy(),
        features_pdf.rating.to_numpy(),
        is_training,
    )


def standardize_features(x, is_training):
    has_variance = np.ptp(x[is_training], axis=0) > 0
    centre = np.where(has_variance, x[is_training].mean(axis=0), x[is_training][0])
    return (x - centre) / np.where(has_variance, x[is_training].std(axis=0), 1)


def numpy_predictions(x, y, is_training, penalty=0.0, rcond=1e-9):
    x_scaled = standardize_features(x, is_training)
    y_mean = y[is_training].mean()
    design_matrix = np.vstack(
        [x_scaled[is_training], math.sqrt(penalty) * np.eye(len(FEATURES))]
    )
    target = np.concatenate([y[is_training] - y_mean, np.zeros(len(FEATURES))])
    return y_mean + x_scaled @ np.linalg.lstsq(design_matrix, target, rcond=rcond)[0]


def collect_column(df, column):
    return df.toPandas().sort_values("product_id")[column].to_numpy()


def test_scaling_is_fitted_on_training_split(experiment):
    x, _, is_training = collect_arrays(experiment)
    actual = collect_column(experiment.standardized(), list(FEATURES))
    np.testing.assert_allclose(actual, standardize_features(x, is_training), atol=1e-9)


@pytest.mark.parametrize(("model", "penalty"), [("linear", 0.0), ("ridge", 1.0)])
def test_least_squares_and_ridge_match_numpy(experiment, model, penalty):
    actual = collect_column(experiment.predictions(model), "predicted_rating")
    np.testing.assert_allclose(
        actual, numpy_predictions(*collect_arrays(experiment), penalty), atol=1e-6
    )


def test_lasso_satisfies_kkt_conditions(experiment):
    x, y, is_training = collect_arrays(experiment)
    weights = np.array(linear.lasso(experiment.moments).weights)
    residuals = (
        y - collect_column(experiment.predictions("lasso"), "predicted_rating")
    )[is_training]
    neg_gradient = (
        residuals @ standardize_features(x, is_training)[is_training] / len(residuals)
    )
    assert abs(residuals.mean()) < 1e-9
    assert np.all(np.abs(neg_gradient) <= 0.01 + 1e-9)
    np.testing.assert_allclose(
        neg_gradient[weights != 0], 0.01 * np.sign(weights[weights != 0]), atol=1e-9
    )


@pytest.mark.parametrize("price", [1e9, 1e12])
def test_least_squares_is_numerically_stable_with_price_outlier(spark, planted, price):
    outlier_id = (
        planted.training.where("restricted_ingredient_count > 0").first().product_id
    )
    rows = dicts(planted.products)
    next(row for row in rows if row["product_id"] == outlier_id)["price_usd"] = price
    experiment = Experiment(make_products_df(spark, "a", rows).repartition(3))
    actual = collect_column(experiment.predictions("linear"), "predicted_rating")
    np.testing.assert_allclose(
        actual, numpy_predictions(*collect_arrays(experiment), rcond=1e-14), atol=1e-5
    )


def test_lasso_raises_when_not_converged(planted, monkeypatch):
    monkeypatch.setattr(linear, "_LASSO_MAX_SWEEPS", 2)
    with pytest.raises(linear.NotConvergedError):
        linear.lasso(planted.moments)


def test_linear_queries_use_expected_models(spark, small_data):
    x, y, is_training = collect_arrays(
        Experiment(Inputs(spark, small_data).products(A))
    )
    x_scaled = standardize_features(x, is_training)
    linear_preds = numpy_predictions(x, y, is_training)
    ridge_preds = collect_column(
        modelling.fit_ridge(spark, small_data), "predicted_rating"
    )
    np.testing.assert_allclose(
        ridge_preds, numpy_predictions(x, y, is_training, penalty=1.0)
    )
    lasso_preds = collect_column(
        modelling.fit_lasso(spark, small_data), "predicted_rating"
    )
    max_gradient = (
        np.abs((y - lasso_preds)[is_training] @ x_scaled[is_training]).max()
        / is_training.sum()
    )
    assert max_gradient == pytest.approx(0.01)

    weights = dict(
        modelling.rank_coefficients(spark, small_data)
        .select("term", "coefficient")
        .collect()
    )
    np.testing.assert_allclose(
        weights["intercept"] + x_scaled @ [weights[name] for name in FEATURES],
        linear_preds,
    )
    rmse = modelling.residual_stats(spark, small_data).first().rmse
    assert rmse**2 == pytest.approx(np.mean((y - linear_preds)[~is_training] ** 2))
    first_fold = (
        modelling.cross_validate_linear(spark, small_data).where("fold_no = 1").first()
    )
    residuals = y - numpy_predictions(x, y, np.arange(len(y)) >= first_fold.test_count)
    assert first_fold.rmse**2 == pytest.approx(
        np.mean(residuals[: math.ceil(len(y) / 10)] ** 2)
    )


def test_tree_queries_use_expected_models(spark, small_data, monkeypatch):
    for fit_fn in (trees.grow_forest, trees.fit_boosting):
        monkeypatch.setattr(fit_fn, "__defaults__", (2, 2, *fit_fn.__defaults__[2:]))
    experiment = Experiment(Inputs(spark, small_data).products(A))
    for name in ("fit_forest", "fit_boosting"):
        actual_df = getattr(modelling, name)(spark, small_data)
        expected_df = getattr(trees, name)(experiment.training).transform(
            experiment.table
        )
        assert_rows_equal(actual_df, expected_df.select(actual_df.columns))
    comparison_df = modelling.compare_linear_forest(spark, small_data)
    assert_rows_equal(
        comparison_df, evaluation.compare_with_forest(experiment.training)
    )


def test_forest_is_independent_of_default_parallelism(planted, monkeypatch):
    monkeypatch.setattr(trees, "MIN_ROWS_PER_TASK", 100)
    predictions = []
    for cores in (2, 4):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        forest = trees.fit_forest(planted.training, trees=3, depth=3)
        predictions.append(
            collect_column(forest.transform(planted.table), "predicted_rating")
        )
    np.testing.assert_allclose(*predictions, atol=1e-12)


@pytest.mark.usefixtures("like_a_cluster")
def test_propensity_score_matching_agrees_with_numpy(spark, medium_data):
    features_pdf = (
        modelling.rating_features(spark, medium_data)
        .toPandas()
        .sort_values("product_id")
    )
    actual_pdf = (
        modelling.cmr_rating_effect(spark, medium_data)
        .toPandas()
        .sort_values("product_id")
    )
    codes = (
        features_pdf[name].to_numpy()
        for name in ("product_type_encoded", "brand_encoded")
    )
    x = np.column_stack(
        [
            np.ones(len(features_pdf)),
            features_pdf.log_price,
            *(c[:, None] == np.unique(c) for c in codes),
        ]
    )
    penalty = np.diag(np.arange(x.shape[1]) > 0)
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ weights))
        gradient = x.T @ (p - features_pdf.has_cmr.to_numpy()) + penalty @ weights
        weights -= np.linalg.solve(x.T * (p * (1 - p)) @ x + penalty, gradient)
    np.testing.assert_allclose(actual_pdf.propensity, p, atol=2e-4)

    treated = actual_pdf[actual_pdf.has_cmr == 1]
    controls = actual_pdf[actual_pdf.has_cmr == 0]
    for row in treated.itertuples():
        distances = (controls.propensity - row.propensity).abs()
        nearest_ratings = controls.rating[distances == distances.min()]
        assert row.match_count == len(nearest_ratings)
        assert row.matched_rating == pytest.approx(nearest_ratings.mean())
    assert controls.match_count.isna().all() and controls.matched_rating.isna().all()
    np.testing.assert_allclose(
        actual_pdf.cmr_effect, (treated.rating - treated.matched_rating).mean()
    )


def test_matched_effect_is_null_without_cmr_products(spark):
    experiment = Experiment(
        make_products_df(spark, "a", generate_nonlinear_products(5, cmr_count=0))
    )
    effects_df = propensity.estimate_matched_effect(experiment.table, experiment.codes)
    assert_rows_equal(
        effects_df.drop("product_id", "rating"), [(0, None, None, None, None)] * 5
    )


def test_cross_validation_matches_ten_separate_fits(experiment):
    x, y, _ = collect_arrays(experiment)
    folds = np.array_split(np.arange(len(y)), 10)
    fold_rmses = []
    for fold in folds:
        predicted = numpy_predictions(x, y, ~np.isin(np.arange(len(y)), fold))
        fold_rmses.append(math.sqrt(np.mean((y - predicted)[fold] ** 2)))
    mean_rmse = float(np.mean(fold_rmses))
    std_rmse = float(np.std(fold_rmses))
    summary = (
        mean_rmse,
        std_rmse,
        min(fold_rmses),
        max(fold_rmses),
        100 * std_rmse / mean_rmse,
    )
    expected = [(i + 1, len(folds[i]), fold_rmses[i], *summary) for i in range(10)]
    assert_rows_equal(
        evaluation.validate_linear(experiment.table), expected, tolerance=1e-6
    )


def test_residual_summary_matches_numpy(experiment):
    x, y, is_training = collect_arrays(experiment)
    residuals = (y - numpy_predictions(x, y, is_training))[~is_training]
    metrics = (residuals.mean(), residuals.std(), residuals.min(), residuals.max())
    metrics += (math.sqrt(np.mean(residuals**2)), np.abs(residuals).mean())
    summary_df = evaluation.residual_summary(experiment.predictions("linear"))
    assert_rows_equal(
        summary_df, [(len(y), len(residuals), *map(float, metrics))], tolerance=1e-6
    )


def test_cross_validation_is_empty_with_fewer_rows_than_folds(spark):
    features_df = Experiment(
        make_products_df(spark, "a", generate_nonlinear_products(9))
    ).table
    assert evaluation.validate_linear(features_df).isEmpty()
    assert evaluation.compare_with_forest(features_df).isEmpty()


def test_split_holds_out_about_20_percent_independent_of_partitioning(spark):
    ids_df = spark.range(10_000).selectExpr("concat('P', id) AS product_id")
    test_df = features.with_split(ids_df).where("split = 'test'")
    assert abs(test_df.count() - 2000) <= 160
    assert_rows_equal(
        features.with_split(ids_df.repartition(3)).where("split = 'test'"), test_df
    )


def test_rare_null_and_literal_other_brands_share_category_code(spark):
    brands = ["b"] * 3 + ["Z"] * 2 + ["É"] * 2 + ["Other", None]
    products_df = make_products_df(
        spark, "a", [{"brand_name": name, "product_type": "Men"} for name in brands]
    )
    assert_rows_equal(
        features.code_table(
            products_df, CategoryCodes.fit(products_df, coded_brands=2)
        ),
        [
            ("product_type", "Men", 0, 9),
            ("brand", "Other", 0, 4),
            ("brand", "Z", 1, 2),
            ("brand", "b", 2, 3),
        ],
    )


def test_coefficients_are_ranked_overall_and_per_sign(spark):
    weights = {"a": 0.5, "b": -0.5, "c": 0.0, "d": 2.0, "e": 0.2, "f": 0.1}
    fit = linear.LinearFit(
        linear.Scaling(list(weights), [], []), 4.0, list(weights.values())
    )
    expected = [
        ("intercept", 4.0, None, None, None, False, False),
        ("d", 2.0, 1, "positive", 1, True, True),
        ("a", 0.5, 2, "positive", 2, True, True),
        ("b", -0.5, 3, "negative", 1, True, True),
        ("e", 0.2, 4, "positive", 3, True, True),
        ("f", 0.1, 5, "positive", 4, True, False),
        ("c", 0.0, 6, "zero", 1, False, False),
    ]
    assert_rows_equal(
        evaluation.coefficient_ranking(spark, fit), expected, ordered=True
    )


@pytest.mark.parametrize("model", training.MODELS)
def test_model_is_independent_of_test_labels_row_order_and_partitioning(
    spark, planted, monkeypatch, model
):
    for name, fit_fn in training.TREE_MODELS.items():
        monkeypatch.setitem(training.TREE_MODELS, name, partial(fit_fn, trees=3))
    test_ids = {
        row.product_id for row in planted.table.where("split = 'test'").collect()
    }
    modified_rows = [
        row | {"rating": 1.0} if row["product_id"] in test_ids else row
        for row in reversed(dicts(planted.products))
    ]
    retrained = Experiment(make_products_df(spark, "a", modified_rows).repartition(5))
    assert_rows_equal(
        retrained.predictions(model).drop("rating"),
        planted.predictions(model).drop("rating"),
    )


def test_boosting_step_is_learning_rate_times_mean_leaf_residual(planted):
    train_df = planted.training
    one_tree_preds, two_tree_preds = (
        collect_column(
            trees.fit_boosting(train_df, num_trees, depth=1).transform(train_df),
            "predicted_rating",
        )
        for num_trees in (1, 2)
    )
    residuals = collect_column(train_df, "rating") - one_tree_preds
    steps = np.round(two_tree_preds - one_tree_preds, 9)
    assert len(set(steps)) == 2
    for step in set(steps):
        assert step == pytest.approx(0.1 * residuals[steps == step].mean(), abs=1e-8)


def test_forest_significantly_outperforms_linear_model_on_nonlinear_data(planted):
    fit_small_forest = partial(trees.fit_forest, trees=10, depth=6)
    result_pdf = evaluation.compare_with_forest(
        planted.training, fit_forest=fit_small_forest
    ).toPandas()
    linear_folds, forest_folds = (
        result_pdf[result_pdf.model == name].sort_values("fold_no")
        for name in ("linear", "forest")
    )
    assert list(linear_folds.fold_no) == list(range(1, 11))
    assert list(linear_folds.test_count) == list(forest_folds.test_count)
    assert linear_folds.test_count.sum() == planted.moments.count
    assert np.ptp(linear_folds.test_count) <= 1
    assert forest_folds.rmse.max() < linear_folds.rmse.min()
    np.testing.assert_allclose(forest_folds.mean_rmse, np.mean(forest_folds.rmse))
    np.testing.assert_allclose(
        forest_folds.std_rmse, np.std(forest_folds.rmse.to_numpy())
    )

    t = pooled_t_statistic(linear_folds.rmse.to_numpy(), forest_folds.rmse.to_numpy())
    np.testing.assert_allclose(result_pdf.t_statistic, t)
    np.testing.assert_allclose(result_pdf.p_value, two_sided_p_value(t, 18), atol=1e-8)
    assert result_pdf.significant.all()


def test_leaderboard_matches_numpy(planted):
    predictions = {name: planted.predictions(name) for name in training.LINEAR_MODELS}
    _, y, is_training = collect_arrays(planted)
    scores = []
    for name, predictions_df in predictions.items():
        residuals = (y - collect_column(predictions_df, "predicted_rating"))[
            ~is_training
        ]
        r2 = 1 - np.mean(residuals**2) / y[~is_training].var()
        scores.append(
            (
                math.sqrt(np.mean(residuals**2)),
                name,
                float(np.abs(residuals).mean()),
                float(r2),
            )
        )
    dataset_stats = (len(y), len(residuals), float(y.std(ddof=1)))
    expected = [
        (
            name,
            rank,
            rmse,
            mae,
            r2,
            rmse - min(scores)[0],
            *dataset_stats,
            name == "ridge",
        )
        for rank, (rmse, name, mae, r2) in enumerate(sorted(scores), start=1)
    ]
    assert_rows_equal(
        evaluation.leaderboard(predictions, planted.table, "ridge"),
        expected,
        ordered=True,
    )


def test_all_models_outperform_mean_baseline_and_linear_model_is_saved(
    spark, medium_data, tmp_path
):
    leaderboard = modelling.train_rating_models(
        spark, medium_data, str(tmp_path)
    ).collect()
    assert {row.model: row.selected for row in leaderboard} == {
        m: m == "linear" for m in training.MODELS
    }
    assert all(row.r2 > 0 and row.mae <= row.rmse for row in leaderboard)

    products_df = Inputs(spark, medium_data).products(A).where(features.is_usable())
    candidates_df = products_df.withColumnsRenamed(
        {
            "product_id": "candidate_id",
            "restricted_ingredient_count": "planned_restricted_count",
            "cmr_count": "planned_cmr_count",
        }
    )
    actual_df = RatingModel.load(spark, str(tmp_path / "rating_model")).predict(
        candidates_df
    )
    expected_df = modelling.fit_linear(spark, medium_data)
    assert_rows_equal(
        actual_df.drop("status", "brand_used"), expected_df.drop("split", "rating")
    )


def plans(spark, *row_overrides):
    defaults = {
        "price_usd": 30.0,
        "planned_restricted_count": 2,
        "planned_cmr_count": 1,
        "product_type": "Men",
    }
    rows = [
        {"candidate_id": i, **defaults, **overrides}
        for i, overrides in enumerate(row_overrides)
    ]
    return make_df(spark, SCORING_INPUT, rows)


def test_model_save_overwrites_and_round_trips(spark, planted, tmp_path):
    untrained = RatingModel(CategoryCodes((), ("L'Élan \\ ${x}", "Other")), None)
    for model in (untrained, planted.rating_model()):
        model.save(spark, str(tmp_path))
        assert RatingModel.load(spark, str(tmp_path)) == model


def test_predict_flags_invalid_input_and_maps_unknown_brands_to_other(spark, planted):
    known_brand = planted.codes.brands[0]
    invalid = [{"price_usd": price} for price in (None, math.nan, math.inf, -1.0)]
    invalid += [{"planned_restricted_count": count} for count in (None, -1, -10)]
    invalid += [{"planned_cmr_count": -1, "product_type": None}]
    unknown_types = [{"product_type": None}, {"product_type": "men"}]
    valid = [
        {"brand_name": known_brand},
        {"brand_name": known_brand.upper()},
        {"planned_restricted_count": 2**63 - 1},
    ]
    rows = (
        planted.rating_model()
        .predict(plans(spark, *invalid, *unknown_types, *valid))
        .collect()
    )
    assert [row.status for row in rows] == ["bad_input"] * 8 + ["unknown_type"] * 2 + [
        "ok"
    ] * 3
    assert [row.brand_used for row in rows[-3:]] == [known_brand, "Other", "Other"]
    assert all((row.predicted_rating is None) == (row.status != "ok") for row in rows)


def test_price_curve_matches_prediction_at_each_price(spark, planted):
    model = planted.rating_model()
    prices = np.linspace(10, 150, 50).tolist()
    predictions = model.predict(
        plans(spark, *({"price_usd": price} for price in prices))
    ).collect()
    expected = [
        (0, i + 1, prices[i], predictions[i].predicted_rating) for i in range(50)
    ]
    assert_rows_equal(
        model.price_curves(plans(spark, {}, {"price_usd": None})), expected
    )
