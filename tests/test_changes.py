"""Tables that keep what each batch changed."""

import math

from pyspark.sql import functions as F

from tests.oracle import rows
from torbido.plans import live
from torbido.plans.preparation import catalog_of
from torbido.plans.streams import snapshot_latest
from torbido.plans.usable_cycles import POLYMER, TOP_LEVEL, operating_map
from torbido.sources import tables
from torbido.streaming.changes import publish_changes, read_changes, read_current
from torbido.streaming.runner import run_to_end
from torbido.streaming.sources import replay_messages
from torbido.workspace import materialize


def test_only_changed_rows_are_written(spark, tmp_path):
    root, nan = str(tmp_path / "table"), float("nan")
    assert read_current(spark, root) is None and read_changes(spark, root) is None
    batches = [[("a", 1.0, 1), ("b", None, 2), ("c", nan, 3)], [("a", 1.0, 1), ("b", None, 2), ("c", nan, 3)],
               [("a", None, 1), ("b", None, 5), ("d", 0.0, 0)], [], [("c", 2.0, 3), ("d", 0.0, 0)]]
    held = {}
    for n, batch in enumerate(batches):
        frame = spark.createDataFrame(batch, "k string, x double, key int")
        for _ in range(2):  # a repeated batch changes nothing
            publish_changes(frame, root, ["k"], n, full_every=2)
        new = [r for r in batch if repr(held.get(r[0])) != repr(r)]
        held |= {r[0]: r for r in batch}
        assert sorted(map(repr, [tuple(r)[1:] for r in read_changes(spark, root, n - 1).collect()])) == sorted(map(repr, new))
        assert sorted(map(repr, map(tuple, read_current(spark, root).collect()))) == sorted(map(repr, held.values()))
    assert read_current(spark, root, before=1).where("x is null").count() == 1


def test_advice_follows_the_stream(spark, sf0001, tmp_path):
    """One batch or a file at a time, with a stop in between: the same advice, and no batch repeats what was sent."""
    catalog = catalog_of(spark, sf0001)
    settings = operating_map(spark, sf0001)
    best = materialize(live.clearest_settings(settings), "best")
    for level, group in settings.where("n >= 5").toPandas().groupby("feed_level"):
        ranked = sorted(group.itertuples(), key=lambda r: (round(r.mean_turbidity, 6), -r.n, r.polymer_level, r.screw_level))
        row = best.where(F.col("feed_level") == int(level)).first()
        assert (row.best_polymer_level, row.best_screw_level) == (ranked[0].polymer_level, ranked[0].screw_level)

    messages, parts = tables.messages(spark, sf0001), str(tmp_path / "messages")
    cut = messages.agg(F.percentile_approx("timestamp", 0.6)).first()[0]
    for part in messages.where(F.col("timestamp") <= F.lit(cut)), messages.where(F.col("timestamp") > F.lit(cut)):
        part.coalesce(1).write.mode("append").parquet(parts)
        run_to_end(live.advise_machines(replay_messages(spark, parts, 1), catalog, best, str(tmp_path / "run"), None))
    got = read_current(spark, str(tmp_path / "run" / "advice")).toPandas()
    assert rows(got) == rows(live.recommend_settings(spark, sf0001).toPandas())
    sent = read_changes(spark, str(tmp_path / "run" / "advice")).toPandas().sort_values("version")
    for _, machine in sent.groupby("id_macchina"):
        values = machine.drop(columns="version").astype(object).map(repr)
        assert not (values.iloc[1:].reset_index(drop=True) == values.iloc[:-1].reset_index(drop=True)).all(axis=1).any()

    present = {r["id_macchina"]: r for r in snapshot_latest(spark, sf0001).collect()}
    limits = next(s for s in catalog.sensors if s.name == POLYMER)
    assert set(got["id_macchina"]) == set(present)
    for r in got.itertuples():
        value = present[r.id_macchina][catalog.alias(POLYMER)]
        inside = value is not None and limits.low <= value <= limits.high
        level = math.floor((value - limits.low) / (limits.high - limits.low) * TOP_LEVEL + 0.5) if inside else None
        assert (None if math.isnan(r.polymer_level) else r.polymer_level) == level
