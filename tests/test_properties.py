"""Properties of the bucketed ordered operators on generated inputs: they equal
plain key-wide windows whatever the bucket width and partitioning."""

import datetime as dt

from hypothesis import given, settings, HealthCheck
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from torbido.operators.ordering import sequence_number, with_previous

T0 = dt.datetime(2026, 3, 2)

rows = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", None]),
        st.one_of(st.none(), st.integers(min_value=0, max_value=400)),
        st.one_of(st.none(), st.text(alphabet="0123456789abcdef", min_size=0, max_size=3)),
        st.integers(min_value=0, max_value=3),
    ),
    min_size=1, max_size=60,
)


def frame(spark, data, parts):
    recs = [(k, None if t is None else T0 + dt.timedelta(seconds=t), i, float(v)) for k, t, i, v in data]
    return spark.createDataFrame(recs, "k string, t timestamp, id string, v double").repartition(parts)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows, ranges=st.sampled_from([None, 1, 5, 40]), parts=st.integers(min_value=1, max_value=6))
def test_sequence_number_equals_row_number(spark, data, ranges, parts):
    df = frame(spark, data, parts)
    got = sequence_number(df, ["k"], "t", tiebreak=["id", "v"], out="n", partitions=ranges)
    w = Window.partitionBy("k").orderBy(*[F.col(c).asc_nulls_first() for c in ("t", "id", "v")])
    want = df.withColumn("n", F.row_number().over(w))
    key = lambda r: repr(tuple(r))
    assert sorted(got.select("k", "t", "id", "v", "n").collect(), key=key) == sorted(
        want.select("k", "t", "id", "v", "n").collect(), key=key)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows, width=st.sampled_from([5, 60, 100000]), parts=st.integers(min_value=1, max_value=6))
def test_previous_row_equals_lag(spark, data, width, parts):
    df = frame(spark, [r for r in data if r[1] is not None], parts).dropDuplicates(["k", "t"])
    got = with_previous(df, ["k"], ["t"], ["v"], bucket_seconds=width)
    want = df.withColumn("prev_v", F.lag("v").over(Window.partitionBy("k").orderBy("t")))
    key = lambda r: repr(tuple(r))
    assert sorted(got.select("k", "t", "v", "prev_v").collect(), key=key) == sorted(
        want.select("k", "t", "v", "prev_v").collect(), key=key)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows, width=st.sampled_from([5, 60, 100000]), gap=st.sampled_from([3, 30, 200]),
       parts=st.integers(min_value=1, max_value=6))
def test_gap_sessions_equal_plain_sessions(spark, data, width, gap, parts):
    from torbido.operators.ordering import gap_sessions
    df = frame(spark, [r for r in data if r[1] is not None], parts)
    got = gap_sessions(df, ["k"], "t", gap, bucket_seconds=width)
    w = Window.partitionBy("k").orderBy("t")
    step = F.when(F.lag("t").over(w).isNull()
                  | ((F.unix_seconds("t") - F.unix_seconds(F.lag("t").over(w))) > gap), 1).otherwise(0)
    plain = df.withColumn("g", F.sum(step).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    plain = plain.withColumn("session_start", F.min("t").over(Window.partitionBy("k", "g")))
    key = lambda r: repr(tuple(r))
    assert sorted(got.select("k", "t", "session_start").collect(), key=key) == sorted(
        plain.select("k", "t", "session_start").collect(), key=key)
