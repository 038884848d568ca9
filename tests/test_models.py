"""Feature, fitting and metric checks against closed forms, MLlib and hand results."""

import math
import tracemalloc

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from torbido.models import elastic_net as EN
from torbido.models import moments as MOM
from torbido.models.features import assemble, fit_standardizer, fold_column, split_column, standardized
from torbido.models.metrics import regression_metrics
from torbido.models.model import linear_model, load_model, network_model, save_model
from torbido.models.neural import NetworkConfig, _flat, _gradients, _measure, _unflat, init_layers, train_network
from torbido.functions.predict import forward


def test_standardise_hand_case(spark):
    df = spark.createDataFrame([([1.0, 5.0],), ([3.0, 5.0],), ([5.0, 5.0],)], "f array<double>")
    means, stds = fit_standardizer(df, "f", 2)
    got = sorted(r[0] for r in df.select(standardized(F.col("f"), means, stds)).collect())
    assert got == [[-1.0, 0.0], [0.0, 0.0], [1.0, 0.0]]


def test_metrics_hand_case(spark):
    df = spark.createDataFrame([(1.0, 1.5), (2.0, 2.0), (3.0, 2.0), (4.0, 4.5), (None, 1.0), (float("nan"), 2.0)], "y double, p double")
    r = regression_metrics(df, "y", "p", ["n", "mse", "rmse", "mae", "r2"]).first()
    assert r["n"] == 4 and math.isclose(r["mse"], 0.375) and math.isclose(r["rmse"], 0.612372, rel_tol=1e-6)
    assert math.isclose(r["mae"], 0.5) and math.isclose(r["r2"], 0.7)
    const = spark.createDataFrame([(1.0, 1.5), (1.0, 2.0)], "y double, p double")
    assert regression_metrics(const, "y", "p", ["r2"]).first()["r2"] is None


def test_assemble_skip_and_keep(spark):
    df = spark.createDataFrame([(1.0, 2.0, None), (None, 2.0, 1.0), (float("nan"), 1.0, 3.0)], "a double, b double, y double")
    assert [r["features"] for r in assemble(df, ["a", "b"], invalid="skip").collect()] == [[1.0, 2.0]]
    kept = assemble(df, ["a", "b"], invalid="keep").collect()
    assert len(kept) == 3 and math.isnan(kept[1]["features"][0])


def test_split_and_folds_do_not_depend_on_partitioning(spark):
    df = spark.range(5000).withColumn("k", F.col("id") * 7)
    a = {r["id"]: (r["s"], r["f"]) for r in df.repartition(3).select("id", split_column(42, ["k"]).alias("s"), fold_column(42, ["k"]).alias("f")).collect()}
    b = {r["id"]: (r["s"], r["f"]) for r in df.repartition(11).select("id", split_column(42, ["k"]).alias("s"), fold_column(42, ["k"]).alias("f")).collect()}
    assert a == b
    n_test = sum(1 for s, _ in a.values() if s == "test")
    assert abs(n_test - 1000) <= 4 * math.sqrt(0.16 * 5000)
    assert {f for _, f in a.values()} == {0, 1, 2}


def _planted(spark, n=400, seed=3):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3)) * [1.0, 5.0, 0.2] + [10.0, -3.0, 1.0]
    y = 3 + 2 * x[:, 0] - 0.5 * x[:, 1] + rng.normal(scale=0.3, size=n)
    return spark.createDataFrame([(list(map(float, r)), float(v)) for r, v in zip(x, y)], "features array<double>, label double"), x, y


@pytest.mark.parametrize("reg,alpha", [(0.1, 0.0), (0.1, 0.5), (0.3, 1.0), (0.0, 0.0)])
def test_fit_matches_mllib(spark, reg, alpha):
    df, _, _ = _planted(spark)
    m = MOM.gather(df, "features", "label", 3)[None]
    ours = EN.fit(m, reg, alpha)
    vec = df.select(*[F.col("features")[j].alias(f"x{j}") for j in range(3)], "label")
    vec = VectorAssembler(inputCols=["x0", "x1", "x2"], outputCol="v").transform(vec)
    lr = LinearRegression(featuresCol="v", labelCol="label", regParam=reg, elasticNetParam=alpha,
                          maxIter=5000, tol=1e-12, standardization=True, solver="auto")
    ml = lr.fit(vec)
    scale = max(abs(c) for c in ml.coefficients)
    assert np.allclose(ours.coefficients, ml.coefficients.toArray(), atol=2e-4 * scale)
    assert math.isclose(ours.intercept, ml.intercept, abs_tol=2e-3)


def test_one_feature_closed_form(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=300) * 2 + 1
    y = 1.5 * x + rng.normal(size=300)
    df = spark.createDataFrame([([float(a)], float(b)) for a, b in zip(x, y)], "features array<double>, label double")
    m = MOM.gather(df, "features", "label", 1)[None]
    lam, alpha = 0.2, 0.5
    sx, sy, r = x.std(), y.std(), np.corrcoef(x, y)[0, 1]
    slope = np.sign(r) * max(abs(r) - lam * alpha / sy, 0) / (1 + lam * (1 - alpha) / sy) * sy / sx
    fit = EN.fit(m, lam, alpha)
    assert math.isclose(fit.coefficients[0], slope, rel_tol=1e-9)
    assert math.isclose(fit.intercept, y.mean() - slope * x.mean(), rel_tol=1e-9)


def test_constant_label_and_constant_feature():
    m = MOM.Moments(3.0, np.array([1.0, 2.0]), np.zeros((2, 2)))
    f = EN.fit(m, 0.1, 0.5)
    assert f.coefficients.tolist() == [0.0] and f.intercept == 2.0


def test_cross_validation_ties_go_to_first_candidate(spark):
    df, _, _ = _planted(spark)
    tagged = df.withColumn("fold", fold_column(42, ["features", "label"]))
    by = MOM.gather(tagged, "features", "label", 3, group_col="fold")
    scores = EN.cross_validate([by[i] for i in range(3)], EN.default_grid())
    assert len(scores) == 36 and scores[:12] == scores[12:24] == scores[24:]
    assert EN.best_index(scores) < 12


def test_saved_linear_model_predicts_the_same(spark, tmp_path):
    df = spark.createDataFrame([(1.0, 2.0), (3.0, None), (5.0, 1.0)], "a double, b double")
    model = linear_model(["a", "b"], [2.0, 1.0], [1.0, 0.0], [0.5, 3.0], 1.0)
    before = [r["prediction"] for r in model.transform(df).collect()]
    loaded = load_model(save_model(model, str(tmp_path / "m")))
    after = [r["prediction"] for r in loaded.transform(df).collect()]
    assert before[0] == after[0] == 1.0 + 0.5 * (1.0 - 2.0) and math.isnan(before[1]) and math.isnan(after[1])


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    layers = init_layers(3, (5, 4), 0)
    for layer in layers:
        # Non-zero biases keep the check away from ReLU kinks, where a central
        # difference is one-sided.
        layer["bias"] = rng.normal(scale=0.5, size=layer["bias"].shape)
    x, y = rng.normal(size=(7, 3)), rng.normal(size=7)
    shapes = [(l["weights"].shape, l["activation"]) for l in layers]
    g = _flat(_gradients(layers, x, y))
    vec = _flat(layers)
    def loss(v):
        return float(np.mean((forward(_unflat(v, shapes), x) - y) ** 2))
    for i in rng.choice(len(vec), 12, replace=False):
        e = np.zeros_like(vec); e[i] = 1e-6
        assert math.isclose(g[i], (loss(vec + e) - loss(vec - e)) / 2e-6, rel_tol=1e-4, abs_tol=1e-7)


def test_network_learns_non_linear_label_better_than_linear(spark):
    rng = np.random.default_rng(5)
    x = rng.uniform(-2, 2, size=(1500, 2))
    y = np.abs(x[:, 0] - x[:, 1])
    df = spark.createDataFrame([(list(map(float, a)), float(b)) for a, b in zip(x, y)], "features array<double>, label double").repartition(4)
    trained = train_network(df, 2, NetworkConfig(hidden=(32, 16), epochs=30, learning_rate=0.01, replicas=1))
    assert [h["epoch"] for h in trained.history] == list(range(1, 31))
    averaged = train_network(df, 2, NetworkConfig(hidden=(32, 16), epochs=30, learning_rate=0.01, replicas=3))
    assert [h["epoch"] for h in averaged.history] == list(range(1, 31))
    assert averaged.history[-1]["train_mse"] < averaged.history[0]["train_mse"]
    assert all(h["train_mse"] >= 0 and math.isfinite(h["train_mse"]) for h in trained.history)
    lin = EN.fit(MOM.gather(df, "features", "label", 2)[None], 0.0, 0.0)
    lin_mse = float(np.mean((x @ lin.coefficients + lin.intercept - y) ** 2))
    assert trained.history[-1]["train_mse"] < 0.5 * lin_mse
    model = network_model(["a", "b"], None, None, trained.layers)
    pts = spark.createDataFrame([(1.0, -1.0), (None, 0.0)], "a double, b double")
    preds = [r["prediction"] for r in model.transform(pts).collect()]
    assert abs(preds[0] - 2.0) < 0.6 and preds[1] is None


def test_per_group_fits_match_single_fits(spark):
    from torbido.plans.cycles import fit_per_group
    rng = np.random.default_rng(11)
    rows = []
    for g, (w, n) in {"g1": (2.0, 120), "g2": (-1.0, 80), "g3": (0.5, 10)}.items():
        x = rng.normal(size=(n, 2)) * [3.0, 0.1] + [50.0, 1.0]
        y = w * x[:, 0] + 4 * x[:, 1] + rng.normal(scale=0.5, size=n)
        rows += [(g, i, float(a), float(b), float(c)) for i, ((a, b), c) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, "g string, k long, a double, b double, y double")
    scored, models = fit_per_group(df, "g", ["a", "b"], "y", ["k"], min_rows=50)
    fitted = {r["g"]: r for r in models.collect()}
    assert set(fitted) == {"g1", "g2"}
    for g in ("g1", "g2"):
        part = scored.where(F.col("g") == g).where(F.col("split") == "train")
        m = MOM.gather(part, "features", "label", 2)[None]
        one = EN.fit(m, 0.1, 0.0)
        assert np.allclose(fitted[g]["coefficients"], one.coefficients, rtol=1e-8, atol=1e-10)
        assert math.isclose(fitted[g]["intercept"], one.intercept, rel_tol=1e-8, abs_tol=1e-10)


def test_publishing_a_model_again_replaces_it_by_name(spark, tmp_path):
    from torbido.models.model import load_named, publish_model
    df = spark.createDataFrame([(1.0,)], "a double")
    root = str(tmp_path / "models")
    first = publish_model(spark, root, "m", linear_model(["a"], [0.0], [1.0], [1.0], 0.0))
    second = publish_model(spark, root, "m", linear_model(["a"], [0.0], [1.0], [2.0], 0.0))
    assert first != second
    assert load_named(spark, root, "m").transform(df).first()["prediction"] == 2.0
    assert load_model(first).transform(df).first()["prediction"] == 1.0


def test_columns_constant_in_a_fold_get_no_weight(spark):
    rng = np.random.default_rng(11)
    rows = [([float(a), c, 1e6 + 0.1 if g else float(b)], float(a), g)
            for g, c in ((0, 0.1), (1, 0.1), (2, 0.1)) for a, b in rng.normal(size=(37, 2))]
    df = spark.createDataFrame(rows, "features array<double>, label double, g int").repartition(5)
    folds = MOM.gather(df, "features", "label", 3, "g")
    for m, constant in ((folds[0], [1]), (folds[1], [1, 2]), (folds[1] + folds[2], [1, 2])):
        for reg, alpha in ((0.0, 0.5), (0.01, 0.0), (0.01, 1.0)):
            w = EN.fit(m, reg, alpha).coefficients
            assert all(w[j] == 0 for j in constant) and w[0] > 0.9


def test_network_training_streams_batches_and_is_one_method(spark):
    rows = [([float(i % 7), float(i % 5)], float(i % 7)) for i in range(400)]
    df = spark.createDataFrame(rows, "features array<double>, label double")
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    try:
        small = train_network(df, 2, NetworkConfig(hidden=(8, 4), epochs=4, learning_rate=0.01))
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
    assert small.history[-1]["train_mse"] < small.history[0]["train_mse"]
    alone = train_network(df.limit(1), 2, NetworkConfig(hidden=(8, 4), epochs=2))
    assert [h["val_mse"] for h in alone.history] == [None, None]


def test_training_rows_are_dealt_evenly_and_alike_for_any_layout(spark):
    from torbido.models.neural import deal_rows
    rng = np.random.default_rng(3)
    rows = [([1.0, 2.0], 3.0)] * 6000 + [(a.tolist(), float(a.sum())) for a in rng.normal(size=(6000, 2))]
    df = spark.createDataFrame(rows, "features array<double>, label double")
    dealt = deal_rows(df, 40, 300).withColumn("part", F.spark_partition_id())
    sizes = [r[0] for r in dealt.groupBy("part").agg(F.sum("_copies")).select("sum(_copies)").collect()]
    assert sum(sizes) == 12000 and len(sizes) == 40 and max(sizes) < 2 * 300, "a repeated row is spread over shards"
    config = NetworkConfig(hidden=(8, 4), epochs=3, learning_rate=0.01, shard_rows=300)
    one, other = (train_network(x, 2, config) for x in (df.coalesce(1), df.repartition(7)))
    assert one == other and one.history[-1]["train_mse"] < one.history[0]["train_mse"]
    assert one.history[-1]["val_mse"] > 0


def test_measuring_many_copies_takes_little_memory():
    rng = np.random.default_rng(3)
    layers = init_layers(20, (128, 64), 42)
    x, val = np.repeat(rng.normal(size=(100, 20)), 500, axis=0), rng.random(50_000) < 0.2
    y = x[:, 0]
    tracemalloc.start()
    got = _measure(layers, x, y, val)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    errors = forward(layers, x) - y
    assert got["n_train"] + got["n_val"] == 50_000 and got["sse_val"] == pytest.approx((errors[val] ** 2).sum())
    assert got["sae_train"] == pytest.approx(np.abs(errors[~val]).sum())
    assert peak < 20e6, peak
