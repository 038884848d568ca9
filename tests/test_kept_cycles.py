"""The stored table of cycles equals a rebuild from all readings after every delivery."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.oracle import rows
from torbido.operators.current import latest_versions, machine_readings
from torbido.plans import kept_cycles
from torbido.plans.cycles import cycles
from torbido.plans.preparation import catalog_of
from torbido.schema import READING_DDL
from torbido.sources import tables
from torbido.streaming.changes import read_changes

PV01, PV02 = "PV01_VelocitàTamburo", "PV02_VelocitàCoclea"


def by_key(df):
    return {r[:2]: r[2:] for r in rows(df.toPandas())}


def deliver_all(spark, catalog, root, deliveries):
    """Deliver one after the other; compare the table and its list of changes with rebuilds."""
    received, before = None, {}
    for number, part in enumerate(deliveries):
        kept_cycles.deliver(part, catalog, root)
        received = part if received is None else received.unionByName(part)
        want = cycles(machine_readings(latest_versions(received)), catalog)
        now = by_key(want)
        assert by_key(kept_cycles.read_cycles(spark, root).select(want.columns)) == now
        changes = read_changes(spark, os.path.join(root, "cycles"), number - 1)
        kinds = Counter(r["change"] for r in changes.collect())
        assert kinds["added"] == len(now.keys() - before.keys()) and kinds["removed"] == len(before.keys() - now.keys())
        assert kinds["changed"] == sum(before[k] != now[k] for k in before.keys() & now.keys())
        before = now
    return kinds


@pytest.mark.parametrize("which", ["sf0001", "odd_dir"])
def test_deliveries_equal_a_rebuild(spark, request, which, tmp_path):
    tables_dir = request.getfixturevalue(which)
    readings = tables.readings(spark, tables_dir)
    part = F.pmod(F.xxhash64("id", "valore", "updatedAt"), F.lit(3))
    deliveries = [readings.where(part == n) for n in range(3)]
    last = deliver_all(spark, catalog_of(spark, tables_dir), str(tmp_path), [*deliveries, deliveries[1]])
    assert not last  # repeating a delivery changes nothing


def test_corrections_join_split_and_move_cycles(spark, sf0001, tmp_path):
    """Made-up readings of one machine, seconds after a full hour's end, so that cycles cross it."""
    start = dt.datetime(2026, 3, 2, 8, 59, 55)

    def reading(key, second, value, updated, sensor=PV01, machine="M"):
        at = None if second is None else start + dt.timedelta(seconds=second)
        return key, machine, value, at, start, start + dt.timedelta(days=updated), sensor, "number"

    deliveries = [
        [reading("a", 0, 1.0, 1), reading("b", 4, 2.0, 1, PV02), reading("c", 12, 3.0, 1), reading("d", 30, float("nan"), 1)],
        [reading("e", 8, 4.0, 2, PV02)],  # joins both cycles
        [reading("e", 40, 4.0, 3, PV02), reading("b", 4, 2.0, 0, PV02)],  # moves away, so they part again; b is outdated
        [reading("d", 30, 5.0, 4), reading("c", None, 3.0, 4), reading("a", 0, 1.0, 4, machine=None)],
        [reading("f", 7, 1.0, 5, "no such sensor"), reading(None, 7, 1.0, 5)],
    ]
    deliver_all(spark, catalog_of(spark, sf0001), str(tmp_path),
                [spark.createDataFrame(d, READING_DDL) for d in deliveries])


def test_weekly_deliveries_are_reported(spark, sf0001, tmp_path):
    readings = tables.readings(spark, sf0001).where("updatedAt is null or updatedAt < timestamp'2026-03-16 00:00:00Z'")
    readings.write.parquet(str(tmp_path / "readings.parquet"))
    tables.sensor_catalog(spark, sf0001).write.parquet(str(tmp_path / "sensor_catalog.parquet"))
    root = str(tmp_path / "table")
    got = kept_cycles.maintain_cycles(spark, str(tmp_path), root).orderBy(F.asc_nulls_first("week")).collect()
    assert [r["week"] for r in got][-2:] == [dt.date(2026, 3, 2), dt.date(2026, 3, 9)]
    assert sum(r["readings"] for r in got) == readings.count()
    total = 0
    for r in got:
        total += r["added"] - r["removed"]
        assert r["total"] == total
    assert total == kept_cycles.read_cycles(spark, root).count() > 0
