"""End-to-end jobs on the sf0.01 tables: laws stated by each job's purpose."""

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from torbido.models.metrics import regression_metrics
from torbido.models.model import load_model
from torbido.plans import cycles, modelling, quality
from torbido.plans.modelling import TrainConfig, train_linear
from torbido.plans.preparation import catalog_of


def test_train_config_is_checked_before_any_data_is_read():
    with pytest.raises(ValueError):
        TrainConfig(scenario="everything")
    with pytest.raises(ValueError):
        TrainConfig(folds=1)
    with pytest.raises(ValueError):
        TrainConfig(scale_on="test")


def test_cycle_training_laws_and_saved_model(spark, sf001):
    catalog = catalog_of(spark, sf001)
    counted = cycles._counted_cycles(spark, sf001, catalog)
    model_dir = tempfile.mkdtemp(prefix="torbido-models-")
    config = TrainConfig(model_name="cycles_test")
    result = train_linear(spark, counted, catalog, catalog.filtered, config,
                          key_cols=["id_macchina", "cycle_start"], model_dir=model_dir)
    row = result.metrics.first()
    assert row["n_train"] + row["n_test"] == counted.count()
    assert row["rmse"] >= 0 and row["r2"] <= 1
    assert result.cv_scores.count() == 36 and result.cv_scores.where("is_best").count() == 1
    assert spark.read.parquet(result.model_path + "_cv_scores").count() == 36
    # The saved model's own test error is the reported one.
    model = load_model(result.model_path)
    ex, _, _ = modelling._examples(counted, catalog, catalog.filtered, 42, ["id_macchina", "cycle_start"])
    test = ex.where((F.col("split") == "test")).drop("features")
    again = regression_metrics(model.transform(test), "label", "prediction", ["rmse"]).first()["rmse"]
    assert math.isclose(again, row["rmse"], rel_tol=1e-12)


def test_standard_training_without_repeated_rows_is_an_error(spark, sf001):
    with pytest.raises(ValueError):
        modelling.train_linear_standard(spark, sf001).collect()


def test_sketches_stay_within_their_bounds(spark, sf001):
    q = quality.approx_sensor_quantiles(spark, sf001).collect()
    cur = quality.current_readings(spark, sf001)
    for r in q:
        vals = sorted(v["valore"] for v in cur.where((F.col("nome_parametro") == r["nome_parametro"])
                                                    & F.col("valore").isNotNull() & ~F.isnan("valore")).collect())
        assert len(vals) == r["n"]
        for p, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            positions = [i + 1 for i, v in enumerate(vals) if v == got]
            assert any(abs(k / len(vals) - p) <= 0.01 for k in positions)
    exact = {r["day"]: r["m"] for r in spark.read.parquet(os.path.join(sf001, "readings.parquet"))
             .where(F.col("id_macchina").isNotNull() & F.col("data_registrazione").isNotNull())
             .groupBy(F.to_date("data_registrazione").alias("day"))
             .agg(F.countDistinct(F.lower("id_macchina")).alias("m")).collect()}
    for r in quality.approx_machines_per_day(spark, sf001).collect():
        want = exact[r["day"]]
        assert abs(r["machines"] - want) <= max(1, 0.05 * want)


def _brute_force(model, values):
    import numpy as np
    from torbido.functions.predict import forward
    x = np.array(values, dtype=float)
    if any(v is None for v in values) or np.isnan(x).any():
        return None
    if model.scaled:
        mu, sd = np.array(model.means), np.array(model.stds)
        z = np.where(sd == 0, 0.0, (x - mu) / np.where(sd == 0, 1.0, sd))
    else:
        z = x
    if model.kind == "linear":
        if model.coefficients is None:
            return None
        return model.intercept + float(np.dot(model.coefficients, z))
    return float(forward(model.layers, z[None, :])[0])


def test_score_all_models_matches_brute_force(spark, sf001):
    from torbido.functions.names import column_alias
    from torbido.models import registry as R
    from torbido.sources import tables
    models = {(m.model_name, m.trained_at): m for m in R.versions(tables.model_registry(spark, sf001))}
    cyc = {(r["id_macchina"], r["cycle_start"]): r for r in cycles.cycle_observations(spark, sf001).collect()}
    got = cycles.score_all_models(spark, sf001).collect()
    assert len(got) == len(models) * len(cyc)
    for r in got:
        m = models[(r["model_name"], r["trained_at"])]
        row = cyc[(r["id_macchina"], r["cycle_start"])]
        want = _brute_force(m, [row[column_alias(f)] for f in m.features])
        if want is None:
            assert r["prediction"] is None
        else:
            assert math.isclose(r["prediction"], want, rel_tol=1e-9, abs_tol=1e-9)


def test_stream_window_stats_matches_arrival_order_replay(spark, sf001):
    import datetime as dt
    from torbido.plans import streams
    from torbido.sources import messages as MSG
    from torbido.sources import tables
    names = set(catalog_of(spark, sf001).names)
    decoded = MSG.decode_strict(tables.messages(spark, sf001), keep=("timestamp", "partition", "offset"))
    recs = sorted(
        (r for r in decoded.collect() if r["id_macchina"] is not None and r["valore"] is not None
         and r["data_registrazione"] is not None and r["nome_parametro"] in names),
        key=lambda r: (r["timestamp"], r["partition"], r["offset"]))
    seen, groups = None, {}
    for r in recs:
        t = r["data_registrazione"]
        late = seen is not None and (seen - t).total_seconds() > 7200
        seen = t if seen is None else max(seen, t)
        if late:
            continue
        start = dt.datetime(t.year, t.month, t.day, t.hour, t.minute - t.minute % 10)
        groups.setdefault((start, r["id_macchina"], r["nome_parametro"]), []).append(r["valore"])
    got = {(r["window_start"], r["id_macchina"], r["nome_parametro"]): r for r in streams.stream_window_stats(spark, sf001).collect()}
    assert set(got) == set(groups)
    for k, vals in groups.items():
        g = got[k]
        assert g["n"] == len(vals) and g["min"] == min(vals) and g["max"] == max(vals)
        assert math.isclose(g["mean"], sum(vals) / len(vals), rel_tol=1e-9)
        assert g["window_end"] - g["window_start"] == dt.timedelta(minutes=10)


def test_sample_readings_bounds(spark, sf001):
    from torbido.plans import preparation
    from torbido.sources import tables
    full = tables.readings(spark, sf001)
    n = full.count()
    sample = preparation.sample_readings(spark, sf001)
    k = sample.count()
    assert abs(k - 0.1 * n) <= 4 * math.sqrt(0.09 * n)
    share_all = {r[0]: r[1] / n for r in full.groupBy("nome_parametro").count().collect()}
    share_kept = {r[0]: r[1] / k for r in sample.groupBy("nome_parametro").count().collect()}
    for name, s in share_kept.items():
        assert abs(s - share_all[name]) <= 4 * math.sqrt(0.09 * n) / k + 4 * math.sqrt(s * (1 - s) / k)
    again = sorted(map(tuple, preparation.sample_readings(spark, sf001).collect()), key=repr)
    assert again == sorted(map(tuple, sample.collect()), key=repr)


def test_spike_readings_match_pandas(spark, sf001):
    cur = quality._current_by_machine(spark, sf001)
    names = catalog_of(spark, sf001).names
    pdf = cur.where(F.col("nome_parametro").isin(names) & F.col("data_registrazione").isNotNull()
                    & F.col("valore").isNotNull() & ~F.isnan("valore")).toPandas()
    pdf = pdf.sort_values(["id_macchina", "nome_parametro", "data_registrazione", "id"])
    pdf["prev"] = pdf.groupby(["id_macchina", "nome_parametro"])["valore"].shift(1)
    pdf["before"] = pdf.groupby(["id_macchina", "nome_parametro"])["valore"].shift(2)
    want = set()
    for r in pdf.itertuples():
        if r.prev != r.prev or r.prev == 0 or r.valore == 0 or abs(r.valore - r.before) <= 0.02 * abs(r.before):
            continue
        ratio = r.valore / r.prev
        if any(abs(ratio - f) <= abs(f) * 0.02 for f in quality.SPIKE_FACTORS):
            want.add(r.id)
    got = {r["id"] for r in quality.spike_readings(spark, sf001).collect()}
    assert got == want and len(got) > 0


def test_sensor_constant_on_shared_cycles_has_no_correlation(spark):
    import numpy as np
    import pandas as pd
    from torbido.plans.cycles import _pair_sums
    rng = np.random.default_rng(3)
    a, b = rng.normal(size=50), np.full(50, 0.1)
    b[:10], a[:10] = rng.normal(size=10), np.nan
    found = next(_pair_sums(["a", "b"])(iter([pd.DataFrame({"a": a, "b": b})])))
    assert found["low_b"][0] == found["high_b"][0] == 0.1 and found["low_a"][0] < found["high_a"][0]
