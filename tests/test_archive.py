"""The archived topic streams again as the topic did, whatever the size of its batches."""

import pytest
from pyspark.sql import functions as F

from tests.oracle import rows
from torbido.plans import streams
from torbido.plans.archiving import archived_days
from torbido.plans.preparation import catalog_of
from torbido.sources import tables
from torbido.sources.archive import archive_messages, read_archive, replay_archive
from torbido.streaming.runner import read_latest, run_through, run_to_end, start_append
from torbido.streaming.sources import replay_messages


@pytest.fixture(scope="module")
def archive(spark, sf0001, tmp_path_factory):
    """The topic, archived in two goes from one checkpoint."""
    folder = tmp_path_factory.mktemp("archive")
    live, root = str(folder / "live"), str(folder / "root")
    messages = tables.messages(spark, sf0001)
    cut = messages.agg(F.percentile_approx("timestamp", 0.5)).first()[0]
    for part in messages.where(F.col("timestamp") <= F.lit(cut)), messages.where(F.col("timestamp") > F.lit(cut)):
        part.write.mode("append").parquet(live)
        run_to_end(archive_messages(replay_messages(spark, live, 1), root, str(folder / "checkpoint"), None))
    return root


def replayed(spark, stream, folder):
    run_through(start_append(stream, str(folder / "out"), str(folder / "checkpoint"), trigger="0 seconds"))
    return spark.read.parquet(str(folder / "out"))


def test_the_replay_equals_the_topic(spark, sf0001, archive, tmp_path):
    topic = tables.messages(spark, sf0001)
    assert rows(read_archive(spark, archive).select(*topic.columns).toPandas()) == rows(topic.toPandas())
    for size in (None, 37):
        again = replayed(spark, replay_archive(spark, archive, max_per_batch=size), tmp_path / str(size))
        assert again.columns == topic.columns and rows(again.toPandas()) == rows(topic.toPandas())
    with pytest.raises(ValueError):
        replay_archive(spark, archive, max_per_batch=0)


def test_batches_are_limited_ordered_and_resumed(spark, sf0001, archive, tmp_path):
    seen = []
    first = {"impianto.letture": {0: 20, 1: 10**9}}

    def collect(batch, _):
        found = [(r["partition"], r["offset"]) for r in batch.select("partition", "offset").collect()]
        seen.append(found)
        if len(seen) == 3:
            raise RuntimeError("stopped on purpose")

    def start():
        return (replay_archive(spark, archive, first, 25).writeStream.foreachBatch(collect)
                .option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(processingTime="0 seconds").start())

    with pytest.raises(Exception, match="stopped on purpose"):
        run_through(start())
    failed = seen.pop()
    seen.append([])  # keeps the count above three
    seen.append([])
    run_through(start())
    assert failed in seen, "the interrupted batch comes again, unchanged"
    assert max(map(len, seen)) <= 25
    for partition in range(6):
        offsets = [o for batch in seen for p, o in batch if p == partition]
        kept = {0: "offset >= 20", 1: "false"}.get(partition, "true")
        stored = tables.messages(spark, sf0001).where(F.col("partition") == partition).where(kept)
        assert offsets == [r[0] for r in stored.select("offset").orderBy("offset").collect()]


def test_jobs_run_on_the_archive(spark, sf0001, archive, tmp_path):
    catalog = catalog_of(spark, sf0001)
    query, out = streams.score_stream(
        spark, sf0001, streams.FILTERED_LINEAR, catalog.filtered, keys=("id_macchina",), pick="latest", strict=True,
        missing="null", stream=replay_archive(spark, archive, max_per_batch=100), trigger="0 seconds")
    run_through(query)
    assert rows(read_latest(spark, out).toPandas()) == rows(
        streams.score_stream_latest_by_machine(spark, sf0001).toPandas())


def test_missing_offsets(spark):
    """Made-up messages with gaps, also between days and between far-apart offsets."""
    day = "timestamp '2026-03-0{} 10:00:00'"
    found = [("t", 0, 5, 1, b"ab"), ("t", 0, 7, 1, b""), ("t", 0, 10, 2, b"c"), ("t", 0, 3_000_000, 2, b"d"), ("u", 0, 9, 1, b"")]
    frame = spark.createDataFrame(found, "topic string, partition int, offset long, day int, value binary").withColumn(
        "timestamp", F.when(F.col("day") == 1, F.expr(day.format(1))).otherwise(F.expr(day.format(2))))
    got = {(r.topic, r.day.day): tuple(r)[3:] for r in archived_days(frame).collect()}
    assert got == {("t", 1): (2, 2, 5, 7, 1), ("t", 2): (2, 2, 10, 3_000_000, 2 + 2_999_989), ("u", 1): (1, 0, 9, 9, 0)}
