"""Operators on small hand-built inputs, checked against hand-computed results
or a plain single-partition window (the brute-force version)."""

import datetime as dt
import math

from pyspark.sql import Window
from pyspark.sql import functions as F

from torbido.operators import prepare as P
from torbido.operators.current import latest_versions, merge_current
from torbido.operators.ordering import gap_sessions, sequence_number, trailing_blocks, with_previous
from torbido.schema import READING_SCHEMA

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def ts(seconds):
    return None if seconds is None else T0 + dt.timedelta(seconds=seconds)


def readings(spark, rows):
    """rows: (id, machine, value, time_s, sensor)."""
    data = [(i, m, v, ts(t), ts(t), ts(t), s, "number") for i, m, v, t, s in rows]
    return spark.createDataFrame(data, READING_SCHEMA)


def test_alignment_repeated_rows_and_profile(spark):
    series = {"a": [1, 1, 2, 3, 3], "b": [10, 10, 20], "y": [5, 5, 7, 9, 9]}
    rows = [(f"{s}{k}", "m1", float(v), k, s) for s, vals in series.items() for k, v in enumerate(vals)]
    df = readings(spark, rows).unionByName(spark.createDataFrame([(None,) * 8], READING_SCHEMA))
    aliases = {"a": "a", "b": "b", "y": "y"}
    wide = P.to_wide(P.with_ordinal(P.drop_empty(df)), ["a", "b", "y"], aliases)
    got = sorted(tuple(r)[1:] for r in wide.collect())
    assert got == [(1.0, 10.0, 5.0), (1.0, 10.0, 5.0), (2.0, 20.0, 7.0), (3.0, None, 9.0), (3.0, None, 9.0)]
    distinct = sorted(tuple(r) for r in P.distinct_rows(wide, ["a", "b", "y"]).collect())
    assert distinct == sorted([(1.0, 10.0, 5.0, 2), (2.0, 20.0, 7.0, 1), (3.0, None, 9.0, 2)], key=repr) or \
        sorted(distinct, key=repr) == sorted([(1.0, 10.0, 5.0, 2), (2.0, 20.0, 7.0, 1), (3.0, None, 9.0, 2)], key=repr)
    repeated = P.repeated_rows(wide, ["a", "b", "y"])
    assert sorted((tuple(r) for r in repeated.collect()), key=repr) == sorted(
        [(1.0, 10.0, 5.0, 2), (3.0, None, 9.0, 2)], key=repr)
    prof = {r["column_name"]: r for r in P.profile(repeated, ["a", "b", "y", "n"]).collect()}
    assert prof["a"]["non_null"] == 2 and prof["a"]["mean"] == 2.0
    assert math.isclose(prof["a"]["stddev"], 1.414214, rel_tol=1e-6)
    assert (prof["a"]["min"], prof["a"]["max"]) == (1.0, 3.0)
    assert prof["b"]["non_null"] == 1 and prof["b"]["stddev"] is None and prof["b"]["mean"] == 10.0


def test_profile_treats_nan_as_largest_value(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "x double")
    r = P.profile(df, ["x"]).first()
    assert r["non_null"] == 2 and math.isnan(r["mean"]) and r["min"] == 1.0 and math.isnan(r["max"])


def _odd_rows():
    # Made-up readings with NULL times, tied times, NULL ids and NULL machines.
    rows = []
    k = 0
    for m in ["m1", "m2", None]:
        for s in ["a", "b"]:
            for t in [None, None, 0, 5, 5, 7, 3600 * 3 + 1, 3600 * 3 + 1, 3600 * 9, 3600 * 9 + 200, 3600 * 30]:
                k += 1
                rows.append((None if k % 7 == 0 else f"id{k % 5}", m, float(k % 3), t, s))
    return rows


def test_sequence_number_matches_plain_window(spark):
    df = readings(spark, _odd_rows()).repartition(5)
    keys = ["id_macchina", "nome_parametro"]
    order = ["data_registrazione", "id", "valore", "updatedAt"]
    got = sequence_number(df, keys, "data_registrazione", tiebreak=order[1:], out="k", partitions=9)
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    want = df.withColumn("k", F.row_number().over(w))
    cols = [*keys, *order, "k"]
    assert sorted(map(tuple, got.select(*cols).collect()), key=repr) == sorted(map(tuple, want.select(*cols).collect()), key=repr)


def test_numbering_a_huge_key_takes_even_tasks(spark):
    df = spark.range(40_000).selectExpr("if(id % 10 = 0, id % 7, 99) as k", "timestamp_seconds(id % 50) as t", "id", "1 as x")
    got = sequence_number(df.repartition(6), ["k"], "t", tiebreak=["id"], out="n", partitions=16)
    per_key = got.groupBy("k").agg(F.count("*").alias("rows"), F.countDistinct("n").alias("numbers"), F.max("n").alias("last"))
    assert per_key.where("rows <> numbers or rows <> last").count() == 0 and got.count() == 40_000
    sizes = [r[0] for r in df.repartitionByRange(16, "k", "t", "id").groupBy(F.spark_partition_id()).count().select("count").collect()]
    assert max(sizes) < 2 * 40_000 / 16, "one key holds nine tenths of all rows"


def test_bucketed_previous_and_sessions_match_plain_windows(spark):
    df = readings(spark, [r for r in _odd_rows() if r[3] is not None]).select("id_macchina", "data_registrazione").distinct()
    got = with_previous(df, ["id_macchina"], ["data_registrazione"], ["data_registrazione"], bucket_seconds=60)
    w = Window.partitionBy("id_macchina").orderBy("data_registrazione")
    want = df.withColumn("prev_data_registrazione", F.lag("data_registrazione").over(w))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.select(*got.columns).collect()), key=repr)

    sess = gap_sessions(df, ["id_macchina"], "data_registrazione", 600, bucket_seconds=60)
    flag = F.when(F.col("p").isNull() | ((F.unix_seconds("data_registrazione") - F.unix_seconds("p")) > 600), 1).otherwise(0)
    plain = df.withColumn("p", F.lag("data_registrazione").over(w)).withColumn("g", F.sum(flag).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    plain = plain.withColumn("session_start", F.min("data_registrazione").over(Window.partitionBy("id_macchina", "g")))
    assert sorted(map(tuple, sess.collect()), key=repr) == sorted(
        map(tuple, plain.select("id_macchina", "data_registrazione", "session_start").collect()), key=repr)


def test_trailing_blocks_give_exact_rolling_means(spark):
    df = spark.createDataFrame([(m, i, float(i * i % 7)) for m in ["x", "y"] for i in range(1, 24)], "k string, seq long, v double")
    blocks = trailing_blocks(df, ["k"], "seq", lookback=3, block_rows=5)
    w = Window.partitionBy("k", "_block").orderBy("seq").rowsBetween(-3, 0)
    got = blocks.withColumn("r", F.avg("v").over(w)).where(~F.col("_halo")).select("k", "seq", "r")
    plain = df.withColumn("r", F.avg("v").over(Window.partitionBy("k").orderBy("seq").rowsBetween(-3, 0)))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, plain.select("k", "seq", "r").collect()))


def test_current_version_merge_is_idempotent_and_order_free(spark):
    base = [("r1", "m", 1.0, 0, "a"), ("r2", "m", 2.0, 0, "a")]
    old = readings(spark, base)
    newer = spark.createDataFrame([("r1", "m", 5.0, ts(0), ts(0), ts(100), "a", "number"),
                                   ("r3", "m", 3.0, ts(0), ts(0), ts(0), "a", "number")], READING_SCHEMA)
    once = merge_current(old, newer)
    twice = merge_current(once, newer)
    other = merge_current(newer, old)
    def rows(d):
        return sorted(map(tuple, d.collect()), key=repr)
    assert rows(once) == rows(twice) == rows(other)
    assert {r["id"]: r["valore"] for r in once.collect()} == {"r1": 5.0, "r2": 2.0, "r3": 3.0}
    assert latest_versions(old.unionByName(old)).count() == 2


def test_sample_keeps_everything_at_fraction_one(spark):
    df = spark.range(100)
    assert P.sample_rows(df, 1.0, 42).count() == 100
    assert P.sample_rows(df, 0.5, 42).collect() == P.sample_rows(df, 0.5, 42).collect()


def test_csv_readings_round_trip(spark, tmp_path):
    from torbido.sources.csv_files import read_readings
    # Made-up readings, including an accented sensor name and empty fields.
    rows = [("r1", "m1", 1.5, 10, "PV16_TorbiditàAcquaChiarita"), ("r2", None, None, None, "PV01")]
    df = readings(spark, rows)
    path = str(tmp_path / "csv")
    df.write.option("header", True).csv(path)
    back = read_readings(spark, path)
    assert back.schema == READING_SCHEMA
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_keyed_sample_is_partition_independent(spark):
    df = spark.range(20000).withColumn("k", F.col("id") % 5000)
    a = P.sample_by_key(df.repartition(3), 0.1, 42, ["k"])
    b = P.sample_by_key(df.repartition(17), 0.1, 42, ["k"])
    assert sorted(r[0] for r in a.collect()) == sorted(r[0] for r in b.collect())
    kept = {r["k"] for r in a.collect()}
    assert abs(len(kept) - 500) <= 4 * (0.09 * 5000) ** 0.5
    assert a.groupBy("k").count().where("count != 4").count() == 0


def test_merging_into_a_table_by_batches_or_twice_gives_the_same_state(spark, tmp_path):
    from torbido.operators.current import merge_into_table, read_current_table
    rows = [(f"r{i % 7}", "m", float(i), i, "a") for i in range(20)]
    df = readings(spark, rows)
    first, second = df.where(F.col("valore") < 10), df.where(F.col("valore") >= 10)
    split_root, once_root = str(tmp_path / "split"), str(tmp_path / "once")
    merge_into_table(first, split_root)
    merge_into_table(second, split_root)
    merge_into_table(second, split_root)
    merge_into_table(df, once_root)
    key = lambda r: repr(tuple(r))
    a = sorted(read_current_table(spark, split_root).collect(), key=key)
    b = sorted(read_current_table(spark, once_root).collect(), key=key)
    assert a == b and len(a) == 7


def test_many_small_merges_equal_one(spark, tmp_path, monkeypatch):
    from torbido.operators import current
    monkeypatch.setattr(current, "FULL_EVERY", 3)
    df = readings(spark, [(f"r{i % 5}", "m", float(i * 7 % 11), i, "a") for i in range(16)])
    for n in range(8):
        current.merge_into_table(df.where(f"valore % 8 = {n}"), str(tmp_path / "t"))
    got, want = current.read_current_table(spark, str(tmp_path / "t")), latest_versions(df)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect())) and got.columns == df.columns


def test_interrupted_versions_are_never_read(spark, tmp_path):
    from torbido.sources.versions import newest_version, publish, read_version
    root = str(tmp_path / "table")
    assert newest_version(spark, root) is None
    publish(spark.range(10), root, 0)
    # What a writer leaves behind that died before, and one that died while, its files were committed.
    (tmp_path / "table" / "attempts" / "1-died" / "_temporary").mkdir(parents=True)
    spark.range(8).write.parquet(f"{root}/attempts/1-half")
    assert read_version(spark, root).count() == 10
    publish(spark.range(20), root, 1)
    publish(spark.range(30), root, 1)
    assert newest_version(spark, root) == 1 and read_version(spark, root).count() == 20
    assert read_version(spark, root, 0).count() == 10
