"""Jobs on valid cycles and the consolidated history, against plain computations."""

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest

from torbido.models.moments import Moments
from torbido.plans import consolidation, usable_cycles
from torbido.plans.cycles import cycle_observations
from torbido.plans.preparation import catalog_of
from torbido.schema import READING_DDL


def _of(x, y):
    z = np.column_stack([x, y])
    centred = z - z.mean(axis=0)
    return Moments(float(len(z)), z.mean(axis=0), centred.T @ centred)


def test_forward_selection_equals_refitting_every_candidate():
    rng = np.random.default_rng(5)
    x = rng.normal(size=(300, 6))
    x[:, 4] = 7.0
    x[:, 5] = 3 * x[:, 1] + 2
    y = 2 * x[:, 1] - x[:, 3] + 0.2 * x[:, 0] + rng.normal(size=300)
    got = usable_cycles.forward_selection(_of(x, y), 4)

    def r2(columns):
        a = np.column_stack([np.ones(300), x[:, columns]])
        rest = y - a @ np.linalg.lstsq(a, y, rcond=None)[0]
        return 1 - rest @ rest / np.sum((y - y.mean()) ** 2)

    chosen = []
    for j, score in got:
        options = {k: r2([*chosen, k]) for k in range(6) if k not in chosen}
        assert math.isclose(score, max(options.values()), abs_tol=1e-9)
        assert j == min(k for k, v in options.items() if max(options.values()) - v < 1e-9)
        chosen.append(j)
    assert chosen[:2] == [1, 3] and len(chosen) == 4
    assert usable_cycles.forward_selection(_of(x, np.ones(300)), 4) == []


def test_walk_forward_equals_direct_fits():
    rng = np.random.default_rng(6)
    weeks = {}
    for w in range(4):
        x = rng.normal(size=(30 + w, 3))
        weeks[w] = (x, x @ [1.0, w, -2.0] + rng.normal(size=30 + w))

    def fit(rows):
        x, y = np.vstack([r[0] for r in rows]), np.concatenate([r[1] for r in rows])
        xc, yc = x - x.mean(axis=0), y - y.mean()
        w = np.linalg.solve(xc.T @ xc / len(y) + 0.1 / y.std() * np.diag(x.var(axis=0)), xc.T @ yc / len(y))
        return w, y.mean() - x.mean(axis=0) @ w

    def rmse(model, rows):
        return np.sqrt(np.mean((rows[1] - rows[0] @ model[0] - model[1]) ** 2))

    got = usable_cycles.walk_forward({w: _of(*rows) for w, rows in weeks.items()})
    assert [g[:3] for g in got] == [(1, 30, 31), (2, 61, 32), (3, 93, 33)]
    for week, _, _, error, first in got:
        assert math.isclose(error, rmse(fit([weeks[w] for w in range(week)]), weeks[week]), rel_tol=1e-9)
        assert math.isclose(first, rmse(fit([weeks[0]]), weeks[week]), rel_tol=1e-9)
    assert got[0][3] == got[0][4]
    assert usable_cycles.walk_forward({}) == []


def _good(catalog, row, name):
    sensor = next(s for s in catalog.sensors if s.name == name)
    value = row[sensor.alias]
    return value is not None and not math.isnan(value) and sensor.low <= value <= sensor.high


def test_completed_history_and_operating_map(spark, sf001):
    catalog = catalog_of(spark, sf001)
    rows = cycle_observations(spark, sf001).collect()
    label = catalog.alias(catalog.label)
    history = {(r["id_macchina"], r["cycle_start"]): r for r in usable_cycles.complete_turbidity(spark, sf001).collect()}
    assert len(history) == len(rows)
    groups = defaultdict(list)
    settings = [usable_cycles.FEED, usable_cycles.POLYMER, usable_cycles.SCREW]
    for r in rows:
        done = history[r["id_macchina"], r["cycle_start"]]
        if _good(catalog, r, catalog.label):
            assert done["source"] == "measured" and done["turbidity"] == r[label]
        elif all(_good(catalog, r, s) for s in catalog.filtered):
            assert done["source"] == "predicted" and math.isfinite(done["turbidity"])
        else:
            assert done["source"] == "missing" and done["turbidity"] is None
        if all(_good(catalog, r, s) for s in [catalog.label, usable_cycles.MOISTURE, *settings]):
            sensors = [next(s for s in catalog.sensors if s.name == n) for n in settings]
            groups[tuple(math.floor((r[s.alias] - s.low) / (s.high - s.low) * 4 + 0.5) for s in sensors)].append(r[label])
    got = {(r["feed_level"], r["polymer_level"], r["screw_level"]): r
           for r in usable_cycles.operating_map(spark, sf001).collect()}
    assert got.keys() == groups.keys()
    means = {k: round(r["mean_turbidity"], 6) for k, r in got.items()}
    for k, values in groups.items():
        assert got[k]["n"] == len(values) and math.isclose(got[k]["mean_turbidity"], np.mean(values), rel_tol=1e-9)
        assert got[k]["place"] == 1 + sum(means[o] < means[k] for o in means if o[0] == k[0])


def test_sources_merge_into_one_history(spark):
    def at(hour):
        return dt.datetime(2026, 3, 1, hour)

    def row(key, source, value=1.0, machine="M1", time=at(1), updated=at(2), sensor="PV05_PortataFango"):
        return key, machine, value, time, at(1), updated, sensor, "number", source

    rows = spark.createDataFrame([
        row("a", "database", 1.0), row("a", "stream", 2.0, updated=at(3)), row("a", "export", 9.0, updated=None),
        row("b", "export", machine="m1"), row("b", "stream"), row("b", "database"), row("b", "database"),
        row("c", "stream", float("nan")), row("c", "database", None), row("d", "export", sensor=" pv02_velocitàcoclea "),
        row("e", "stream", sensor="PV99"), row("e", "stream", sensor=None), row("f", "export", time=None),
        row(None, "database"), row("g", "database", machine=None), row("g", "stream", updated=None),
    ], READING_DDL + ", source string")
    history, rejected = consolidation.merge_sources(rows, ["PV05_PortataFango", "PV02_VelocitàCoclea"])
    got = {r["id"]: r for r in history.collect()}
    assert {k: r["source"] for k, r in got.items()} == {
        "a": "stream", "b": "database", "c": "stream", "d": "export", "g": "stream"}
    assert got["a"]["valore"] == 2.0 and math.isnan(got["c"]["valore"])
    assert got["d"]["nome_parametro"] == "PV02_VelocitàCoclea" and {r["id_macchina"] for r in got.values()} == {"m1"}
    assert sorted((r["id"] or "", r["reason"]) for r in rejected.collect()) == [
        ("", "no id"), ("e", "unknown sensor"), ("e", "unknown sensor"), ("f", "no measurement time"), ("g", "no machine")]


def test_export_training_checks_its_settings_first(spark):
    with pytest.raises(ValueError):
        usable_cycles.train_from_exports(spark, "/no/such/folder", fraction=0.0)
