"""Jobs that follow the message stream give the same result however it is cut into batches."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.oracle import rows
from torbido.plans import live, streams
from torbido.plans.preparation import catalog_of
from torbido.sources import tables
from torbido.sources.messages import decode_strict
from torbido.streaming.held import held_after_each, held_values
from torbido.streaming.runner import run_to_end
from torbido.streaming.sources import replay_messages

T0 = dt.datetime(2026, 3, 2, 8)
COLUMNS = "timestamp timestamp, partition int, offset long, id_macchina string, nome_parametro string, " \
          "data_registrazione timestamp, valore double"


def reports(spark, *rows):
    """Made-up decoded records, one a minute: machine, sensor, minute measured, value."""
    return spark.createDataFrame(
        [(T0 + dt.timedelta(minutes=i), 0, i, m, s, None if t is None else T0 + dt.timedelta(minutes=t), v)
         for i, m, s, t, v in rows], COLUMNS)


def test_late_values_are_not_held(spark):
    first = reports(spark, (0, "m", "A", 5, 1.0), (1, "m", "B", 1, 2.0), (2, "m", "A", 4, 9.0), (3, "m", "A", 5, 3.0),
                    (4, None, "A", 9, 9.0), (5, "m", "A", None, 9.0), (6, "m", "C", 9, 9.0), (7, "n", "C", 1, 9.0))
    second = reports(spark, (130, "m", "B", 0, 9.0), (131, "m", "B", 7, None), (132, "m", "B", 8, 4.0))
    names = {"A": "a", "B": "b"}
    got = [(r["offset"], r["a"], r["b"]) for r in held_after_each(first, names).orderBy("offset").collect()]
    assert got == [(0, 1.0, None), (1, 1.0, 2.0), (3, 3.0, 2.0)]
    held = held_values(first, names)
    assert {r["id_macchina"] for r in held.collect()} == {"m", "n"}
    later = [(r["offset"], r["a"], r["b"]) for r in held_after_each(second, names, held).collect()]
    assert later == [(132, 3.0, 4.0)]
    both = held_after_each(first.union(second), names).orderBy("offset").collect()
    assert [(r["offset"], r["a"], r["b"]) for r in both] == got + later


@pytest.fixture(scope="module")
def parts(spark, sf0001, tmp_path_factory):
    """The stored messages in three files that arrive one after the other."""
    folder = str(tmp_path_factory.mktemp("messages"))
    messages = tables.messages(spark, sf0001)
    cuts = [None, *messages.agg(F.percentile_approx("timestamp", [0.3, 0.7])).first()[0], None]
    for n, (low, high) in enumerate(zip(cuts, cuts[1:])):
        part = messages if low is None else messages.where(F.col("timestamp") > low)
        part = part if high is None else part.where(F.col("timestamp") <= high)
        part.coalesce(1).write.mode("append").parquet(folder)
    return folder


def test_predictions_do_not_depend_on_batches(spark, sf0001, parts, tmp_path):
    from torbido.models import registry
    whole = live.live_predictions(spark, sf0001)
    model = registry.latest(tables.model_registry(spark, sf0001), live.FILTERED_LINEAR)
    run_to_end(live.predict_each_report(spark, replay_messages(spark, parts, 1), model, str(tmp_path), None))
    cut = live.read_predictions(spark, str(tmp_path))
    assert whole.columns == cut.columns and whole.count() > 0
    assert rows(whole.toPandas()) == rows(cut.toPandas())
    last = cut.groupBy("id_macchina").agg(F.max_by("prediction", F.struct("arrival", "partition", "offset")).alias("p"))
    scored = {r["id_macchina"]: r["prediction"] for r in streams.score_stream_latest_by_machine(spark, sf0001).collect()}
    for r in last.collect():
        assert r["p"] == pytest.approx(scored[r["id_macchina"]])


def test_windows_close_and_equal_those_of_all_records(spark, sf0001, parts, tmp_path):
    names = catalog_of(spark, sf0001).names
    stream = decode_strict(replay_messages(spark, parts, 1), keep=streams.ARRIVAL_COLS)
    root = str(tmp_path / "windows")
    run_to_end(streams.keep_window_stats(stream, names, root, str(tmp_path / "checkpoint")))
    stored = decode_strict(tables.messages(spark, sf0001), keep=streams.ARRIVAL_COLS)
    want, got = streams.window_stats(stored, names), streams.read_window_stats(spark, root)
    assert rows(got.toPandas()) == rows(want.toPandas())
    state = streams.read_version(spark, root)
    span = state.where("not closed").agg(F.max("latest") - F.min("window_start")).first()[0]
    assert span < dt.timedelta(hours=2, minutes=10)
