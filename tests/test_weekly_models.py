"""Weekly comparison, promotion and explanation of turbidity models, against plain computations."""

import math
from collections import defaultdict

import numpy as np
import pytest

from torbido.models import registry
from torbido.models.model import latest_model_path, load_named, model_paths, put_back
from torbido.plans import usable_cycles, weekly_models
from torbido.plans.preparation import catalog_of
from torbido.plans.scoring import FILTERED_LINEAR
from torbido.sources import tables


@pytest.fixture(scope="module")
def weekly(spark, sf001):
    """Catalogue, current model, and the valid cycles as plain rows."""
    catalog = catalog_of(spark, sf001)
    model = registry.latest(tables.model_registry(spark, sf001), FILTERED_LINEAR)
    return catalog, model, usable_cycles.weekly_cycles(spark, sf001, catalog).collect()


def predict(model, catalog, row):
    return model.intercept + sum(c * (row[catalog.alias(f)] - m) / s if s else 0.0 for f, c, m, s in zip(
        model.features, model.coefficients, model.means, model.stds))


def test_promotions_equal_direct_predictions(spark, sf001, weekly, tmp_path):
    catalog, model, cycles = weekly
    root, name = str(tmp_path), "served"
    got = weekly_models.promote_model(spark, sf001, name, root).orderBy("week").collect()
    backtest = {r["week"]: r for r in usable_cycles.walk_forward_backtest(spark, sf001).collect()}
    assert [r["week"] for r in got] == sorted(backtest)

    label, serving = catalog.alias(catalog.label), None
    for r in got:
        assert math.isclose(r["rmse_candidate"], backtest[r["week"]]["rmse"], rel_tol=1e-9)
        assert r["n_test"] == backtest[r["week"]]["n_test"] and r["in_service"] == serving
        assert r["promoted"] == (r["rmse_candidate"] < r["rmse_current"] * (1 - 1e-9))
        if serving is None:
            errors = [predict(model, catalog, c) - c[label] for c in cycles if c["week"] == r["week"]]
            assert math.isclose(r["rmse_current"], np.sqrt(np.mean(np.square(errors))), rel_tol=1e-9)
        if r["promoted"]:
            serving = r["week"]

    paths = model_paths(spark, root, name)
    assert len(paths) == 1 + sum(r["promoted"] for r in got)
    rows = spark.createDataFrame(cycles[:50])
    put_back(spark, root, name, paths[0])
    assert latest_model_path(spark, root, name) == paths[0]
    for scored in load_named(spark, root, name).transform(rows).collect():
        assert math.isclose(scored["prediction"], predict(model, catalog, scored), rel_tol=1e-9)
    with pytest.raises(LookupError):
        put_back(spark, root, name, "elsewhere")


def test_promoted_version_predicts_as_it_was_judged(spark, sf001, weekly, tmp_path):
    """The last version saved has the error that was reported for it in the week that promoted it."""
    catalog, _, cycles = weekly
    got = weekly_models.promote_model(spark, sf001, "served", str(tmp_path)).orderBy("week").collect()
    promoted = [r for r in got if r["promoted"]]
    if promoted:
        tested = spark.createDataFrame([c for c in cycles if c["week"] == promoted[-1]["week"]])
        scored = load_named(spark, str(tmp_path), "served").transform(tested).collect()
        errors = [r["prediction"] - r[catalog.alias(catalog.label)] for r in scored]
        assert math.isclose(np.sqrt(np.mean(np.square(errors))), promoted[-1]["rmse_candidate"], rel_tol=1e-9)


def test_a_better_candidate_serves_from_the_next_week():
    from tests.test_usable_cycles import _of
    rng = np.random.default_rng(8)
    weeks = {}
    for w, slope in enumerate([2.0, 2.0, 2.0, -5.0]):
        x = rng.normal(size=(200, 1))
        weeks[w] = _of(x, slope * x[:, 0] + 0.1 * rng.normal(size=200))
    bad = weekly_models.EN.LinearFit(np.array([-4.0]), 0.0)
    rows, promoted = weekly_models.weekly_promotions(weeks, bad)
    assert [(r[0], r[4], r[5]) for r in rows][0] == (1, True, None)
    assert rows[1][5] == 1 and len(promoted) == sum(r[4] for r in rows)
    assert weekly_models.weekly_promotions({}, bad) == ([], [])


def test_changes_are_explained_sensor_by_sensor(spark, sf001, weekly):
    catalog, model, cycles = weekly
    label, groups = catalog.alias(catalog.label), defaultdict(lambda: defaultdict(list))
    for c in cycles:
        groups[c["id_macchina"]][c["week"]].append(c)
    want = {}
    for machine, weeks in groups.items():
        order = sorted(weeks)
        for before, week in zip(order, order[1:]):
            def change(column):
                return np.mean([c[column] for c in weeks[week]]) - np.mean([c[column] for c in weeks[before]])
            shares = {f: c * change(catalog.alias(f)) / s if s else 0.0
                      for f, c, s in zip(model.features, model.coefficients, model.stds)}
            for f, share in shares.items():
                want[machine, week, f] = (before, change(catalog.alias(f)), share, change(label),
                                          change(label) - sum(shares.values()))
    got = {(r[0], r[1], r[3]): (r[2], *r[4:]) for r in weekly_models.explain_turbidity_changes(spark, sf001).collect()}
    assert got.keys() == want.keys() and got
    for k, (before, *numbers) in got.items():
        assert before == want[k][0] and np.allclose(numbers, want[k][1:], rtol=1e-9, atol=1e-8)
