"""Distributed training of a small dense regression network.

Layers: d -> 128 ReLU -> 64 ReLU -> 1 linear, mean squared error, Adam
(Kingma and Ba 2015).  Each epoch broadcasts the current weights and Adam
moments; every partition runs mini-batch Adam over its own rows in NumPy and
returns its updated state, which is averaged by row count (model averaging,
McMahan et al. 2017).  The number of partitions follows the number of rows, so each
holds a bounded part, and their states are averaged in a tree.  Only the parameters (about
8,500 + 128 d numbers per partition) move; rows stay on the executors.  The same pass also measures the
incoming weights' errors on the partition's train and validation rows, so
per-epoch errors cost no extra job.
"""

from __future__ import annotations

import io
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from torbido.functions.predict import forward


@dataclass(frozen=True)
class NetworkConfig:
    hidden: tuple[int, ...] = (128, 64)
    epochs: int = 50
    batch_size: int = 32
    learning_rate: float = 0.001
    validation: float = 0.2
    seed: int = 42
    #: Rows are dealt to so many tasks at least, and to more if a task would get over ``shard_rows``.
    replicas: int = 4
    shard_rows: int = 50_000

    def __post_init__(self):
        if min(self.epochs, self.batch_size, self.replicas, self.shard_rows) < 1 or self.learning_rate <= 0:
            raise ValueError("epochs, batch size, replicas, shard rows and learning rate must be positive")
        if not 0.0 <= self.validation < 1.0:
            raise ValueError("validation fraction must lie in [0, 1)")


def init_layers(d: int, hidden: tuple[int, ...], seed: int) -> list[dict]:
    """Glorot-uniform weights and zero biases."""
    rng = np.random.default_rng(seed)
    sizes = [d, *hidden, 1]
    layers = []
    for i, (a, b) in enumerate(zip(sizes[:-1], sizes[1:])):
        limit = np.sqrt(6.0 / (a + b))
        layers.append({"weights": rng.uniform(-limit, limit, size=(a, b)), "bias": np.zeros(b),
                       "activation": "relu" if i < len(sizes) - 2 else "linear"})
    return layers


def _flat(layers):
    return np.concatenate([np.concatenate([np.ravel(l["weights"]), np.ravel(l["bias"])]) for l in layers])


def _unflat(vec, shapes):
    out, pos = [], 0
    for (a, b), act in shapes:
        w = vec[pos:pos + a * b].reshape(a, b); pos += a * b
        bias = vec[pos:pos + b]; pos += b
        out.append({"weights": w, "bias": bias, "activation": act})
    return out


def _gradients(layers, x, y):
    """Mean-squared-error gradients by back-propagation."""
    acts, h = [x], x
    for l in layers:
        z = h @ l["weights"] + l["bias"]
        h = np.maximum(z, 0.0) if l["activation"] == "relu" else z
        acts.append(h)
    err = (acts[-1][:, 0] - y)[:, None] * (2.0 / len(y))
    grads = [None] * len(layers)
    delta = err
    for i in range(len(layers) - 1, -1, -1):
        grads[i] = {"weights": acts[i].T @ delta, "bias": delta.sum(axis=0)}
        if i > 0:
            delta = (delta @ layers[i]["weights"].T) * (acts[i] > 0)
    return grads


def _pack(arrays) -> bytes:
    buf = io.BytesIO()
    np.save(buf, np.concatenate(arrays))
    return buf.getvalue()


def _unpack(blob: bytes) -> np.ndarray:
    return np.load(io.BytesIO(blob))


#: States that one task averages at a time.
_FAN = 32

_EPOCH_SCHEMA = T.StructType([
    T.StructField("shard", T.LongType()),
    T.StructField("n_train", T.LongType()), T.StructField("n_val", T.LongType()),
    T.StructField("sse_train", T.DoubleType()), T.StructField("sae_train", T.DoubleType()),
    T.StructField("sse_val", T.DoubleType()), T.StructField("sae_val", T.DoubleType()),
    T.StructField("steps", T.LongType()), T.StructField("state", T.BinaryType()),
])


#: Rows that are predicted at a time.  A batch may stand for many more, as equal rows come as one with their number.
_PREDICTED_ROWS = 2048


def _measure(layers, x, y, val):
    errs = np.empty(len(y))
    for start in range(0, len(y), _PREDICTED_ROWS):
        rows = slice(start, start + _PREDICTED_ROWS)
        errs[rows] = forward(layers, x[rows]) - y[rows]
    tr, va = errs[~val], errs[val]
    return dict(n_train=int((~val).sum()), n_val=int(val.sum()), sse_train=float(tr @ tr),
                sae_train=float(np.abs(tr).sum()), sse_val=float(va @ va), sae_val=float(np.abs(va).sum()))


def _adam_steps(layers, vec, m, v, t, xt, yt, order, shapes, cfg):
    b1, b2, eps = 0.9, 0.999, 1e-7
    steps = 0
    for start in range(0, len(yt), cfg.batch_size):
        idx = order[start:start + cfg.batch_size]
        g = _flat(_gradients(layers, xt[idx], yt[idx]))
        t += 1
        steps += 1
        m = b1 * m + (1 - b1) * g
        v = b2 * v + (1 - b2) * g * g
        mhat, vhat = m / (1 - b1 ** t), v / (1 - b2 ** t)
        vec = vec - cfg.learning_rate * mhat / (np.sqrt(vhat) + eps)
        layers = _unflat(vec, shapes)
    return layers, vec, m, v, t, steps


def _arrays(pdf, d):
    copies = pdf["_copies"].to_numpy()
    x = np.array(pdf["features"].tolist(), dtype=float).reshape(-1, d)
    return (np.repeat(x, copies, axis=0), np.repeat(pdf["label"].to_numpy(dtype=float), copies),
            np.repeat(pdf["_val"].to_numpy(dtype=bool), copies))


def _epoch_fn(state_bc, shapes, d, cfg: NetworkConfig, epoch: int | None):
    """Measure the incoming weights on a partition and, if an epoch is given, fit a replica to its rows.

    The partition is streamed: rows are shuffled within each Arrow batch and cut into
    mini-batches, so a task never holds more than one batch.
    """
    def run(batches):
        vec, m, v, t = state_bc.value
        before = layers = _unflat(vec, shapes)
        found = dict(n_train=0, n_val=0, sse_train=0.0, sae_train=0.0, sse_val=0.0, sae_val=0.0)
        steps = 0
        for place, pdf in enumerate(p for p in batches if len(p)):
            x, y, val = _arrays(pdf, d)
            for k, amount in _measure(before, x, y, val).items():
                found[k] += amount
            if epoch is not None:
                order = np.random.default_rng([cfg.seed, epoch, int(pdf["_part"].iloc[0]), place]).permutation(int((~val).sum()))
                layers, vec, m, v, t, taken = _adam_steps(layers, vec, m, v, t, x[~val], y[~val], order, shapes, cfg)
                steps += taken
        yield pd.DataFrame([dict(found, shard=TaskContext.get().partitionId(), steps=steps, state=_pack([vec, m, v]))])
    return run


def _combined(rows: list[dict]) -> dict:
    """The results of several shards as one: sums of errors, and the mean state by fitted rows."""
    rows = sorted(rows, key=lambda r: r["shard"])  # sums of doubles depend on their order
    total = {k: sum(r[k] for r in rows) for k in ("n_train", "n_val", "sse_train", "sae_train", "sse_val", "sae_val")}
    state = sum(r["n_train"] * _unpack(r["state"]) for r in rows) / max(total["n_train"], 1)
    return dict(total, shard=rows[0]["shard"], steps=max(r["steps"] for r in rows), state=_pack([state]))


def _averaged(found: DataFrame, shards: int) -> dict:
    """Average the states of all shards, _FAN of them per task, until few are left for the driver."""
    def combine(batches):
        groups: dict[int, list[dict]] = {}
        for pdf in batches:
            for row in pdf.to_dict("records"):
                groups.setdefault(row["shard"] // _FAN, []).append(row)
        yield from (pd.DataFrame([dict(_combined(group), shard=n)]) for n, group in groups.items())

    while shards > _FAN:
        shards = -(-shards // _FAN)
        found = found.repartition(shards, F.floor(F.col("shard") / _FAN)).mapInPandas(combine, _EPOCH_SCHEMA)
    return _combined([r.asDict() for r in found.collect()])


@dataclass(frozen=True)
class TrainedNetwork:
    layers: list[dict]
    history: list[dict]


def _history_row(epoch: int, found: dict) -> dict:
    def mean(total: str, n: str):
        return found[total] / found[n] if found[n] else None
    return {"epoch": epoch, "train_mse": mean("sse_train", "n_train"), "train_mae": mean("sae_train", "n_train"),
            "val_mse": mean("sse_val", "n_val"), "val_mae": mean("sae_val", "n_val")}


def deal_rows(rows: DataFrame, shards: int, shard_rows: int) -> DataFrame:
    """Rows dealt to ``shards`` partitions by a hash, equal rows as one with their number in ``_copies``.

    A row that is repeated very often is dealt to many shards.  What a shard holds depends on
    the rows alone, not on how they were stored or on the number of executors.
    """
    most = max(shard_rows // 64, 32)
    counted = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_piece", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_n") - 1) / most))))
    return (counted.withColumn("_copies", F.least(F.lit(most), F.col("_n") - F.col("_piece") * most).cast("int"))
            .repartition(shards, F.xxhash64("features", "label") + F.col("_piece")).drop("_n")
            .sortWithinPartitions("features", "label", "_piece").drop("_piece"))


def train_network(examples: DataFrame, d: int, cfg: NetworkConfig = NetworkConfig()) -> TrainedNetwork:
    """Train on rows with ``features`` (array of d doubles) and ``label``.

    A seeded hash of the row holds out a ``validation`` share of the rows, which are only
    measured; the row with the greatest hash is always fitted.  All rows are dealt to tasks
    of about ``shard_rows`` rows.  Each epoch is one Spark job: every task runs
    mini-batch Adam over its rows, and the results are averaged by their rows.
    """
    spark = examples.sparkSession
    u = F.shiftrightunsigned(F.xxhash64(F.lit("validation"), F.lit(cfg.seed), F.col("features"), F.col("label")), 11)
    rows = examples.select("features", "label").withColumn("_u", u)
    top, count = rows.agg(F.max("_u"), F.count(F.lit(1))).first()
    if top is None:
        raise ValueError("the training set is empty")
    held_out = (F.col("_u") < F.lit(cfg.validation * 2.0**53)) & (F.col("_u") < F.lit(top))
    shards = max(cfg.replicas, -(-count // cfg.shard_rows))
    rows = deal_rows(rows.select("features", "label", held_out.alias("_val")), shards, cfg.shard_rows).withColumn(
        "_part", F.spark_partition_id()).persist()

    def pass_over(epoch: int | None):
        shared = spark.sparkContext.broadcast((vec, m, v, t))
        found = _averaged(rows.mapInPandas(_epoch_fn(shared, shapes, d, cfg, epoch), _EPOCH_SCHEMA), shards)
        shared.unpersist()
        return found

    try:
        layers = init_layers(d, cfg.hidden, cfg.seed)
        shapes = [(l["weights"].shape, l["activation"]) for l in layers]
        vec = _flat(layers)
        m, v, t = np.zeros_like(vec), np.zeros_like(vec), 0
        history = []
        for epoch in range(1, cfg.epochs + 1):
            found = pass_over(epoch)
            if epoch > 1:
                # The incoming state is the model after the previous epoch.
                history.append(_history_row(epoch - 1, found))
            vec, m, v = np.split(_unpack(found["state"]), 3)
            t += found["steps"]
        history.append(_history_row(cfg.epochs, pass_over(None)))
        final = [{"weights": l["weights"].tolist(), "bias": l["bias"].tolist(), "activation": l["activation"]}
                 for l in _unflat(vec, shapes)]
        return TrainedNetwork(final, history)
    finally:
        rows.unpersist()
