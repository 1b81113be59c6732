"""Tests for random forest bootstrap sampling, split correctness and scalability."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from formulint.models import evaluation, forest, training, trees
from formulint.models.features import FEATURES, LABEL, PREDICTION
from formulint.models.training import Experiment
from formulint.plans import modelling
from formulint.sources.stored import StoredTable


def make_catalog_df(spark, size):
    """Build screened products with 180 feature combinations and ratings based on price and risk."""
    return spark.range(0, size, 1, 4).selectExpr(
        "concat('P', id) AS product_id",
        "concat('Brand ', id div 60 % 3) AS brand_name",
        "'Hair' AS product_type",
        "double(5 + id % 20) AS price_usd",
        "id % 3 AS restricted_ingredient_count",
        "id % 3 div 2 AS cmr_count",
        "3 + sin(id % 20) + id % 3 / 4 + hash(id) / 1e10 AS rating",
    )


@pytest.fixture(scope="module")
def experiment(spark):
    return Experiment(make_catalog_df(spark, 900))


def brute_force_tree_predictions(bins, labels, depth):
    """Return in-sample predictions of a tree fitted by exhaustive split search on the raw rows."""
    predictions = np.full(len(labels), labels.mean())
    splits = [column <= value for column in bins.T for value in np.unique(column)[:-1]]
    if depth and splits:
        left = min(
            splits,
            key=lambda split: sum(labels[m].var() * m.sum() for m in (split, ~split)),
        )
        for mask in (left, ~left):
            predictions[mask] = brute_force_tree_predictions(
                bins[mask], labels[mask], depth - 1
            )
    return predictions


def test_tree_on_aggregated_cells_matches_brute_force():
    rng = np.random.default_rng(3)
    cells = np.zeros(150, forest._CELL)
    cells["bins"] = rng.integers(0, forest.BINS, cells["bins"].shape)
    cells["draws"] = rng.integers(1, 5, len(cells))
    cell_indices = np.repeat(np.arange(len(cells)), cells["draws"].astype(int))
    bins = cells["bins"][cell_indices]
    labels = rng.normal(4, 1, len(cell_indices))
    cells["total"] = np.bincount(cell_indices, labels)
    tree = forest._grow_subtree(1, cells.tobytes(), depth=5)
    predictions = tree["value"][forest._leaves(tree, bins)]
    np.testing.assert_allclose(
        predictions, brute_force_tree_predictions(bins, labels, 5)
    )


def test_bootstrap_samples_independently_per_product_and_tree():
    hashes = np.random.default_rng(3).integers(-(2**63), 2**63, 1000)
    batch = pa.record_batch(
        {**dict.fromkeys([*FEATURES, LABEL], np.ones(1000)), "hash": hashes}
    )
    untrained = forest.Forest([np.array([])] * len(FEATURES), [None] * 2000, (1, 1))
    sample_sizes = np.concatenate(list(forest._bootstrap_cells(batch, untrained)))[
        "draws"
    ]
    assert len(sample_sizes) == 2000
    assert sample_sizes.mean() == pytest.approx(1000, abs=3)
    assert sample_sizes.var() == pytest.approx(1000, rel=0.1)


def enforce_task_cell_limit(monkeypatch, limit):
    """Fail any task that receives more than ``limit`` cells for a single subtree."""
    grow_subtree = forest._grow_subtree
    cell_bytes = forest._CELL.itemsize

    def grow_with_limit(node, payload, depth):
        if len(payload) > limit * cell_bytes:
            raise MemoryError("too many cells for one task")
        return grow_subtree(node, payload, depth)

    monkeypatch.setattr(forest, "_grow_subtree", grow_with_limit)


@pytest.mark.parametrize("limit", [1, 50])
def test_distributing_large_nodes_produces_same_trees(experiment, monkeypatch, limit):
    expected = trees.fit_forest(experiment.training, trees=3, depth=5)
    monkeypatch.setattr(forest, "MAX_CELLS_PER_TASK", limit)
    enforce_task_cell_limit(monkeypatch, limit)
    actual = trees.grow_forest(experiment.training.repartition(3), trees=3, depth=5)
    for tree, expected_tree in zip(actual.trees, expected.trees, strict=True):
        split_fields = ["id", "feature", "cut", "open_cells"]
        assert tree[split_fields].tolist() == expected_tree[split_fields].tolist()
        np.testing.assert_allclose(tree["value"], expected_tree["value"], rtol=1e-12)


@pytest.mark.parametrize("size", [1, 300])
def test_constant_ratings_are_predicted_exactly(experiment, size):
    train_df = experiment.training.orderBy("product_id").limit(size)
    model = trees.grow_forest(
        train_df.selectExpr("product_id", *FEATURES, "4.1D AS rating")
    )
    assert model.transform(experiment.table).select(
        PREDICTION
    ).distinct().collect() == [(4.1,)]


def count_spark_jobs(spark, action):
    """Return the number of Spark jobs triggered by ``action``."""

    def get_latest_job_id():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return max(spark.sparkContext.statusTracker().getJobIdsForGroup())

    previous_job_id = get_latest_job_id()
    action()
    return get_latest_job_id() - previous_job_id


def test_cross_validation_job_count_is_independent_of_tree_depth(spark, experiment):
    def count_jobs(depth):
        fit = partial(trees.grow_forest, trees=2, depth=depth)
        return count_spark_jobs(
            spark, partial(evaluation.compare_with_forest, experiment.training, 2, fit)
        )

    assert count_jobs(depth=8) == count_jobs(depth=1)


@pytest.mark.parametrize("size", [2_000, 40_000])
def test_tree_task_input_does_not_grow_with_product_count(spark, monkeypatch, size):
    enforce_task_cell_limit(monkeypatch, 200)
    predictions_df = Experiment(make_catalog_df(spark, size)).predictions("forest")
    metrics = evaluation.regression_metrics(predictions_df).first()
    assert metrics.test_count == size
    assert metrics.r2 > 0.95


def test_train_rating_models_sends_only_aggregated_cells_to_tree_tasks(
    spark, monkeypatch, tmp_path
):
    StoredTable(spark, str(tmp_path / "products_a")).replace(
        make_catalog_df(spark, 20_000)
    )
    enforce_task_cell_limit(monkeypatch, 200)
    monkeypatch.setitem(
        training.TREE_MODELS, "boosting", partial(trees.fit_boosting, trees=1)
    )
    leaderboard = modelling.train_rating_models(spark, str(tmp_path)).collect()
    metrics_by_model = {row.model: row for row in leaderboard}
    assert set(metrics_by_model) == set(training.MODELS)
    assert (
        metrics_by_model["forest"].test_count == metrics_by_model["linear"].test_count
    )
    assert metrics_by_model["forest"].r2 > 0.95 > metrics_by_model["linear"].r2


def enforce_task_byte_limit(monkeypatch, func_name, limit):
    """Fail any task that passes more than ``limit`` bytes to ``func_name`` across all its nodes."""
    original_func = getattr(forest, func_name)
    payload_sizes = []

    def call_with_limit(node, payload, depth):
        # Each task deserializes its own copy of the list, so the total is per task.
        payload_sizes.append(len(payload))
        if sum(payload_sizes) > limit:
            raise MemoryError("too many bytes for one task")
        return original_func(node, payload, depth)

    monkeypatch.setattr(forest, func_name, call_with_limit)


def test_cell_limit_applies_across_all_subtrees_in_task(experiment, monkeypatch):
    monkeypatch.setattr(forest, "MAX_CELLS_PER_TASK", 200)
    enforce_task_byte_limit(monkeypatch, "_grow_subtree", 200 * forest._CELL.itemsize)
    model = trees.fit_forest(experiment.training, trees=12, depth=2)
    assert [len(tree) for tree in model.trees] == [7] * 12


def test_large_node_receives_one_histogram_per_task(experiment, configure, monkeypatch):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    monkeypatch.setattr(forest, "MAX_CELLS_PER_TASK", 100)
    histogram = forest._node_histograms(np.zeros(1, forest._CELL))
    enforce_task_byte_limit(monkeypatch, "_split_once", 2 * histogram.nbytes)
    model = trees.grow_forest(experiment.training.repartition(2), trees=1, depth=1)
    assert model.trees[0]["id"].tolist() == [1, 2, 3]


def test_train_rating_models_respects_task_cell_limit(spark, monkeypatch, tmp_path):
    StoredTable(spark, str(tmp_path / "products_a")).replace(
        make_catalog_df(spark, 3000)
    )
    monkeypatch.setattr(forest, "MAX_CELLS_PER_TASK", 1800)
    enforce_task_byte_limit(monkeypatch, "_grow_subtree", 1800 * forest._CELL.itemsize)
    monkeypatch.setitem(
        training.TREE_MODELS, "boosting", partial(trees.fit_boosting, trees=1)
    )
    leaderboard = (
        modelling.train_rating_models(spark, str(tmp_path)).orderBy("place").collect()
    )
    assert {row.model for row in leaderboard} == set(training.MODELS)
    assert leaderboard[0].model == "forest"
    assert leaderboard[0].r2 > 0.95
