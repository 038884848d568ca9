"""Rows of a large table that match a few keys are found before anything of the table is shuffled."""

import datetime as dt

from pyspark.sql import functions as F

from torbido.operators.current import merge_into_table, updated_versions
from torbido.operators.matching import matching, possible_matches
from torbido.schema import READING_DDL


def test_no_match_is_lost_and_few_others_stay(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") > 0, F.concat(F.lit("k"), F.col("id") % 5_000)).alias("key"),
                                      (F.col("id") % 3).alias("part"), "id")
    wanted = spark.createDataFrame([("k7", 1), ("k7", 1), ("k4999", 0), ("other", 2), (None, 0)], "key string, part long")
    want = {r["id"] for r in rows.collect() if (r["key"], r["part"]) in {("k7", 1), ("k4999", 0)}}
    found = {r["id"] for r in possible_matches(rows, wanted, ["key", "part"]).collect()}
    assert want and want <= found and len(found) <= len(want) + 5
    exact = matching(rows, wanted, ["key", "part"])
    assert sorted(exact.columns) == sorted(rows.columns) and sorted(r["id"] for r in exact.collect()) == sorted(want)


def test_only_updates_that_change_a_version_are_returned(spark, tmp_path):
    day = dt.datetime(2026, 3, 2)

    def readings(*rows):
        return spark.createDataFrame([(key, "m", value, day, day, day + dt.timedelta(days=age), "s", "number")
                                      for key, value, age in rows], READING_DDL)

    root = str(tmp_path / "table")
    merge_into_table(readings(("a", 1.0, 1), ("b", 1.0, 1), ("c", float("nan"), 1), ("d", 1.0, 1)), root)
    updates = readings(("a", 2.0, 2), ("a", 3.0, 3), ("b", 2.0, 0), ("c", float("nan"), 1), ("e", 5.0, 1), (None, 1.0, 1))
    got = {r["id"]: (r["now"]["valore"], r["before"] and r["before"]["valore"]) for r in updated_versions(updates, root).collect()}
    assert got == {"a": (3.0, 1.0), "e": (5.0, None)}
