"""Jobs over the broker messages: decoding, landing, snapshots and live scoring.

Streaming jobs read the messages as a stream.  Given a store of archived
messages they replay it to the end (``availableNow``) and return the final
result table; with a Kafka source and a processing-time trigger the same
queries run until stopped, updating their tables after every micro-batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from torbido.functions.names import column_alias
from torbido.functions.timeparts import plus_seconds, seconds_between
from torbido.models import registry as R
from torbido.models.model import feature_columns, linear_model, network_model
from torbido.operators.ordering import gap_sessions, max_before
from torbido.plans.preparation import catalog_of
from torbido.plans.scoring import FILTERED_LINEAR, FILTERED_NETWORK, STANDARD_LINEAR
from torbido.schema import READING_FIELDS, ROLES
from torbido.sources import exports as X
from torbido.sources import messages as MSG
from torbido.sources import tables
from torbido.sources.set_aside import set_aside
from torbido.sources.versions import newest_version, publish, read_all_versions, read_version
from torbido.streaming.changes import start_changes
from torbido.streaming.runner import (check_sensor_list, read_latest, run_to_end, start_append, start_batches,
                                      start_console, start_table)
from torbido.streaming.snapshot import sensor_snapshot
from torbido.streaming.sources import arrival, replay_messages
from torbido.workspace import materialize, new_run_dir

M, S, TM, V, I = ROLES.machine, ROLES.sensor, ROLES.time, ROLES.value, ROLES.id
ARRIVAL_COLS = ("timestamp", "partition", "offset")


# ---------------------------------------------------------------- batch decoding


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message decoded permissively into the reading record, with its position."""
    return MSG.decode(tables.messages(spark, tables_dir))


def decode_messages_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`decode_messages`, also reading decimal numbers sent as strings."""
    return MSG.decode(tables.messages(spark, tables_dir), lenient=True)


def quarantine_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that cannot be landed as readings, with the first reason that applies."""
    classified = MSG.classify(MSG.decode_strict(tables.messages(spark, tables_dir)))
    return classified.where(F.col("reason").isNotNull()).select("partition", "offset", "reason")


def redelivered_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads delivered more than once, with first and last arrival."""
    msgs = tables.messages(spark, tables_dir)
    agg = msgs.groupBy("value").agg(
        F.count(F.lit(1)).cast("long").alias("deliveries"),
        F.min("timestamp").alias("first_arrival"),
        F.max("timestamp").alias("last_arrival"),
        F.min_by("offset", arrival()).alias("first_offset"),
    )
    return agg.where(F.col("deliveries") >= 2)


def ingest_csv_exports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed readings from raw export lines; rejected lines go to a quarantine table.

    Both are written in one pass under ``out_dir`` (a fresh run folder by default, see
    :func:`torbido.sources.set_aside.set_aside`); the accepted readings are returned as written.
    """
    parsed = X.parse_export_lines(tables.export_lines(spark, tables_dir))
    return set_aside(parsed, out_dir or new_run_dir(spark, "exports"))[0]


# ---------------------------------------------------------------- streams


def _stream(spark: SparkSession, tables_dir: str, messages_path: str | None = None) -> DataFrame:
    return replay_messages(spark, messages_path or tables.table_path(tables_dir, "messages"))


def _decoded_stream(spark: SparkSession, tables_dir: str, strict: bool, messages_path: str | None = None,
                    stream: DataFrame | None = None) -> DataFrame:
    raw = _stream(spark, tables_dir, messages_path) if stream is None else stream
    if strict:
        return MSG.decode_strict(raw, keep=ARRIVAL_COLS).drop("_valore_text", "_time_text", "_is_object")
    return MSG.decode(raw, keep=ARRIVAL_COLS)


def _run_complete(spark: SparkSession, stream: DataFrame, purpose: str, transform=None,
                  checkpoint: str | None = None, out_path: str | None = None) -> DataFrame:
    run = new_run_dir(spark, purpose)
    out_path = out_path or os.path.join(run, "result")
    checkpoint = checkpoint or os.path.join(run, "checkpoint")
    run_to_end(start_table(stream, out_path, checkpoint, transform=transform))
    return read_latest(spark, out_path)


def _snapshot_job(spark, tables_dir, sensors, keys, pick, strict, purpose, transform=None, select=None):
    catalog = catalog_of(spark, tables_dir)
    decoded = _decoded_stream(spark, tables_dir, strict=strict)
    snap = sensor_snapshot(decoded, sensors, catalog.aliases, arrival(), keys=keys, pick=pick)
    result = _run_complete(spark, snap, purpose, transform=transform)
    return result.select(*(select or result.columns))


def snapshot_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row for the whole stream: the first value to arrive for each catalogue sensor."""
    catalog = catalog_of(spark, tables_dir)
    return _snapshot_job(spark, tables_dir, catalog.names, (), "first", False, "snapshot-first",
                         select=[catalog.alias(s) for s in catalog.names])


def snapshot_earliest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per machine, each sensor's value with the earliest measurement time."""
    catalog = catalog_of(spark, tables_dir)
    return _snapshot_job(spark, tables_dir, catalog.names, (M,), "earliest", True, "snapshot-earliest",
                         select=[M, *[catalog.alias(s) for s in catalog.names]])


def snapshot_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per machine, each sensor's value with the latest measurement time."""
    catalog = catalog_of(spark, tables_dir)
    return _snapshot_job(spark, tables_dir, catalog.names, (M,), "latest", True, "snapshot-latest",
                         select=[M, *[catalog.alias(s) for s in catalog.names]])


def stored_model(stored: R.StoredModel, missing: str):
    """A stored model as a transformer over sensor columns; ``missing`` says what a linear one gives for absent inputs."""
    features = [column_alias(f) for f in stored.features]
    means = stored.means if stored.scaled else None
    stds = stored.stds if stored.scaled else None
    if stored.is_linear:
        usable = stored.coefficients is not None and stored.intercept is not None and None not in stored.coefficients
        coefficients = stored.coefficients if usable else [float("nan")] * len(features)
        intercept = stored.intercept if usable else float("nan")
        return linear_model(features, means, stds, coefficients, intercept, missing=missing)
    return network_model(features, means, stds, stored.layers)


def _scored(model, columns):
    return lambda batch: model.transform(batch).select(*columns, "prediction")


def score_stream(spark: SparkSession, tables_dir: str, model_name: str | None, sensors: list[str], keys=(),
                 pick: str = "first", strict: bool = False, missing: str = "nan",
                 trigger: str | None = None, checkpoint: str | None = None, out_path: str | None = None,
                 messages_path: str | None = None, model=None, stream: DataFrame | None = None,
                 console: bool = False):
    """Score a running sensor snapshot with a stored model.

    The model is read once when the query starts.  With ``trigger`` set to an
    interval the query keeps running and updates ``out_path`` after each
    micro-batch (see :func:`torbido.streaming.runner.read_latest`); by default
    it processes what is available and stops.  With ``keys`` only the rows that changed are written.
    ``messages_path`` streams archived messages from another folder than the
    store's ``messages`` table; ``stream`` takes any message stream instead, such as
    :func:`torbido.streaming.sources.kafka_messages`.  With ``console`` each result is
    printed, and written only if there are ``keys``.  ``model`` scores with a saved pipeline (for
    example one loaded with :func:`torbido.models.model.load_named`) instead of
    the registry's current ``model_name``.  Returns the started query and the
    output path.
    """
    catalog = catalog_of(spark, tables_dir)
    if model is None:
        model = stored_model(R.latest(tables.model_registry(spark, tables_dir), model_name), missing)
    wanted = sorted(feature_columns(model))
    offered = sorted(catalog.alias(s) for s in sensors)
    if wanted != offered:
        raise ValueError(f"the model reads sensors {wanted}; the stream is configured with {offered}")
    decoded = _decoded_stream(spark, tables_dir, strict=strict, messages_path=messages_path, stream=stream)
    snap = sensor_snapshot(decoded, sensors, catalog.aliases, arrival(), keys=keys, pick=pick)
    columns = [*keys, *[catalog.alias(s) for s in sensors]]
    run = new_run_dir(spark, f"score-{model_name or 'saved'}")
    out_path = out_path or os.path.join(run, "result")
    checkpoint = checkpoint or os.path.join(run, "checkpoint")
    check_sensor_list(spark, checkpoint, list(sensors))
    scored = _scored(model, columns)
    if keys:
        query = start_changes(snap, out_path, checkpoint, keys, scored, trigger, console)
        return query, out_path
    if console:
        return start_console(snap, trigger, checkpoint=checkpoint, transform=scored), None
    return start_table(snap, out_path, checkpoint, transform=scored, trigger=trigger), out_path


def _score_to_end(spark, tables_dir, *args, **kwargs) -> DataFrame:
    query, out = score_stream(spark, tables_dir, *args, **kwargs)
    run_to_end(query)
    return read_latest(spark, out)


def score_stream_standard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The standard linear model applied to one frozen first-value snapshot of the stream."""
    catalog = catalog_of(spark, tables_dir)
    return _score_to_end(spark, tables_dir, STANDARD_LINEAR, catalog.standard)


def score_stream_filtered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The filtered linear model applied to one frozen first-value snapshot of the stream."""
    catalog = catalog_of(spark, tables_dir)
    return _score_to_end(spark, tables_dir, FILTERED_LINEAR, catalog.filtered)


def score_stream_latest_by_machine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per machine, the latest value of each filtered sensor and the linear prediction."""
    catalog = catalog_of(spark, tables_dir)
    return _score_to_end(spark, tables_dir, FILTERED_LINEAR, catalog.filtered, keys=(M,), pick="latest",
                         strict=True, missing="null")


def latest_by_machine_query(spark: SparkSession, tables_dir: str, checkpoint: str, out_path: str,
                            messages_path: str | None = None, trigger: str | None = None):
    """Start per-machine latest-value scoring with the filtered linear model,
    resuming from ``checkpoint`` if it exists."""
    catalog = catalog_of(spark, tables_dir)
    return score_stream(spark, tables_dir, FILTERED_LINEAR, catalog.filtered, keys=(M,), pick="latest",
                        strict=True, missing="null", trigger=trigger, checkpoint=checkpoint, out_path=out_path,
                        messages_path=messages_path)[0]


def score_stream_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per machine, the latest value of each filtered sensor and the network prediction."""
    catalog = catalog_of(spark, tables_dir)
    return _score_to_end(spark, tables_dir, FILTERED_NETWORK, catalog.filtered, keys=(M,), pick="latest",
                         strict=True)


def stream_counts_by_machine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running counts of decoded readings per machine and sensor name, as sent."""
    decoded = _decoded_stream(spark, tables_dir, strict=True).where(F.col(M).isNotNull() & F.col(S).isNotNull())
    counts = decoded.groupBy(M, S).agg(
        F.count(F.lit(1)).cast("long").alias("messages"),
        F.count(V).cast("long").alias("with_value"),
        F.max("timestamp").alias("last_arrival"),
    )
    return _run_complete(spark, counts, "stream-counts")


def message_lag_by_machine(spark: SparkSession, tables_dir: str, late_after_s: float = 300.0) -> DataFrame:
    """Per machine: messages, late arrivals and broker lag after measurement."""
    decoded = _decoded_stream(spark, tables_dir, strict=True).where(F.col(M).isNotNull() & F.col(TM).isNotNull())
    lag = seconds_between("timestamp", TM)
    stats = decoded.groupBy(M).agg(
        F.count(F.lit(1)).cast("long").alias("messages"),
        F.count(F.when(lag > F.lit(late_after_s), 1)).cast("long").alias("late"),
        F.max(lag).alias("max_lag_s"),
        F.avg(lag).alias("mean_lag_s"),
    )
    return _run_complete(spark, stats, "message-lag")


def _land_records(spark: SparkSession, stream: DataFrame, purpose: str) -> DataFrame:
    run = new_run_dir(spark, purpose)
    out = os.path.join(run, "records")
    run_to_end(start_append(stream, out, os.path.join(run, "checkpoint")))
    return spark.read.parquet(out)


def stream_run_sessions(spark: SparkSession, tables_dir: str, gap_s: float = 600.0) -> DataFrame:
    """Run sessions per machine from streamed running-state reports.

    The stream lands qualifying reports with an exactly-once file sink; the
    sessions are then cut over the landed table with the bucketed gap operator,
    so late reports are placed where their time belongs.
    """
    decoded = _decoded_stream(spark, tables_dir, strict=True).where(
        F.col(M).isNotNull() & F.col(TM).isNotNull() & (F.col(S) == F.lit("PV38_StatoMarcia")) & (F.col(V) == 1.0))
    landed = _land_records(spark, decoded.select(M, TM), "run-sessions")
    tagged = gap_sessions(landed, [M], TM, gap_s, out="session_start")
    return tagged.groupBy(M, "session_start").agg(
        plus_seconds(F.max(TM), gap_s).alias("session_end"),
        F.count(F.lit(1)).cast("long").alias("readings"),
    )


WINDOW_MINUTES = 10
LATE_AFTER_S = 7200


def _window_sums(records: DataFrame, catalog_names: list[str], seen_before=None, arrival_bucket_s: int = 60) -> DataFrame:
    """Per event-time window, machine and sensor: count, sum, min, max and latest time of the records in time.

    A record is late, and left out, when its time is more than LATE_AFTER_S before the
    greatest time among records that arrived before it, ``seen_before`` (in microseconds)
    included.  That
    running maximum over arrival order is computed per arrival bucket with a
    carried-in maximum, so no single task sees the whole stream.
    """
    r = records.where(F.col(M).isNotNull() & F.col(V).isNotNull() & F.col(TM).isNotNull()
                      & F.col(S).isin(catalog_names))
    r = r.withColumn("_abk", F.floor(F.unix_micros("timestamp") / F.lit(arrival_bucket_s * 1_000_000)).cast("long"))
    seen = max_before(r, list(ARRIVAL_COLS), TM, "_seen_max", "_abk").withColumn(
        "_seen_max", F.greatest("_seen_max", F.timestamp_micros(F.lit(seen_before).cast("long"))))
    on_time = seen.where(F.col("_seen_max").isNull()
                         | (seconds_between("_seen_max", TM) <= F.lit(LATE_AFTER_S)))
    width = WINDOW_MINUTES * 60 * 1_000_000
    start = F.timestamp_micros(F.floor(F.unix_micros(TM) / F.lit(width)) * F.lit(width))
    return on_time.groupBy(start.alias("window_start"), M, S).agg(
        F.count(F.lit(1)).cast("long").alias("n"), F.sum(V).alias("total"), F.min(V).alias("min"),
        F.max(V).alias("max"), F.max(TM).alias("latest"))


def _window_rows(sums: DataFrame) -> DataFrame:
    return sums.select("window_start", plus_seconds("window_start", WINDOW_MINUTES * 60).alias("window_end"),
                       M, S, "n", (F.col("total") / F.col("n")).alias("mean"), "min", "max")


def window_stats(records: DataFrame, catalog_names: list[str]) -> DataFrame:
    """Per 10-minute event-time window, machine and sensor: n, mean, min and max of the stored records in time."""
    return _window_rows(_window_sums(records, catalog_names))


def keep_window_stats(decoded: DataFrame, catalog_names: list[str], table_root: str, checkpoint: str,
                      trigger: str | None = None):
    """Start a query that keeps :func:`window_stats` of a stream, with its exact rule for late records.

    A batch adds to the windows that are still open.  A window that no record in time can
    reach any more is written a last time as closed and leaves the state.  Read the
    result with :func:`read_window_stats`.
    """
    def add(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        last = newest_version(spark, table_root, before=batch_id)
        before = None if last is None else read_version(spark, table_root, last).where("not closed").drop("closed")
        seen = None if before is None else before.agg(F.max(F.unix_micros("latest"))).first()[0]
        sums = _window_sums(batch, catalog_names, seen)
        if before is not None:
            sums = before.unionByName(sums).groupBy("window_start", M, S).agg(
                F.sum("n").alias("n"), F.sum("total").alias("total"), F.min("min").alias("min"),
                F.max("max").alias("max"), F.max("latest").alias("latest"))
        sums = materialize(sums, "window-sums")
        seen = sums.agg(F.max(F.unix_micros("latest"))).first()[0]
        end = plus_seconds("window_start", WINDOW_MINUTES * 60)
        closed = seconds_between(F.timestamp_micros(F.lit(seen).cast("long")), end) >= F.lit(LATE_AFTER_S)
        publish(sums.withColumn("closed", F.coalesce(closed, F.lit(False))), table_root, batch_id)

    return start_batches(decoded, checkpoint, add, trigger)


def read_window_stats(spark: SparkSession, table_root: str) -> DataFrame:
    """All closed windows, and the open ones as they stood after the newest batch."""
    newest = newest_version(spark, table_root)
    return _window_rows(read_all_versions(spark, table_root).where(F.col("closed") | (F.col("version") == newest)))


def live_window_stats(decoded_stream: DataFrame, catalog_names: list[str], window_minutes: int = 10,
                      late_after: str = "2 hours") -> DataFrame:
    """Streaming form of :func:`window_stats` for live monitoring.

    Spark's watermark releases the state of windows older than the late limit;
    lateness is judged against the greatest time of earlier micro-batches.
    """
    r = decoded_stream.where(F.col(M).isNotNull() & F.col(V).isNotNull() & F.col(TM).isNotNull()
                             & F.col(S).isin(catalog_names))
    w = F.window(TM, f"{window_minutes} minutes")
    return r.withWatermark(TM, late_after).groupBy(w, M, S).agg(
        F.count(F.lit(1)).cast("long").alias("n"), F.avg(V).alias("mean"), F.min(V).alias("min"), F.max(V).alias("max"),
    ).select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
             M, S, "n", "mean", "min", "max")


def stream_window_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """10-minute window statistics per machine and sensor, excluding records
    more than two hours late relative to what arrived before them."""
    catalog = catalog_of(spark, tables_dir)
    decoded = _decoded_stream(spark, tables_dir, strict=True).select(*ARRIVAL_COLS, M, S, TM, V)
    run = new_run_dir(spark, "window-stats")
    table = os.path.join(run, "windows")
    run_to_end(keep_window_stats(decoded, catalog.names, table, os.path.join(run, "checkpoint")))
    return read_window_stats(spark, table)


_LANDED_FIELDS = (*READING_FIELDS, "partition", "offset", "arrival")


def landed_readings(spark: SparkSession, landed_dir: str) -> DataFrame:
    """The landed reading table: one row per id, its earliest arrival.

    Every accepted message is appended as it comes, re-deliveries included; readers
    keep one row per id (a pre-aggregated ``min_by``).
    """
    rows = spark.read.parquet(landed_dir)
    order = F.struct(F.col("arrival"), F.col("partition"), F.col("offset"))
    best = rows.groupBy(I).agg(F.min_by(F.struct(*[F.col(f"`{c}`") for c in _LANDED_FIELDS]), order).alias("r"))
    return best.select(*[F.col(f"r.`{c}`").alias(c) for c in _LANDED_FIELDS])


def land_stream(spark: SparkSession, stream: DataFrame, landed_dir: str, quarantine_dir: str, checkpoint: str,
                trigger: str | None = None):
    """Land a message stream: readings deduplicated by id (earliest arrival kept)
    and rejected messages with their reason, both exactly once.

    Both are appended with the exactly-once file sink, so a restart neither loses nor
    repeats a message and no state is kept; :func:`landed_readings` keeps the earliest
    record of each id when reading.  Returns both queries.
    """
    classified = MSG.classify(MSG.decode_strict(stream, keep=ARRIVAL_COLS))
    good = classified.where(F.col("reason").isNull()).select(
        *[F.col(f"`{c}`") for c in READING_FIELDS], "partition", "offset", F.col("timestamp").alias("arrival"))
    bad = classified.where(F.col("reason").isNotNull()).select("partition", "offset", "reason")
    return (start_append(good, landed_dir, os.path.join(checkpoint, "readings"), trigger=trigger),
            start_append(bad, quarantine_dir, os.path.join(checkpoint, "quarantine"), trigger=trigger))


def land_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message stream landed as a reading table with source positions."""
    run = new_run_dir(spark, "landing")
    landed, quarantine = os.path.join(run, "readings"), os.path.join(run, "quarantine")
    for query in land_stream(spark, _stream(spark, tables_dir), landed, quarantine, os.path.join(run, "checkpoint")):
        run_to_end(query)
    return landed_readings(spark, landed)


def score_stream_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-machine latest-value scoring stopped after half the messages and resumed from its checkpoint.

    The stored messages arrive in two parts, split at the median arrival time.  The
    result equals that of one uninterrupted run.
    """
    messages = tables.messages(spark, tables_dir)
    cut = messages.agg(F.percentile_approx("timestamp", 0.5)).first()[0]
    run = new_run_dir(spark, "restart")
    live, checkpoint, out = (os.path.join(run, name) for name in ("live", "checkpoint", "result"))
    for part in messages.where(F.col("timestamp") <= F.lit(cut)), messages.where(F.col("timestamp") > F.lit(cut)):
        part.write.mode("append").parquet(live)
        run_to_end(latest_by_machine_query(spark, tables_dir, checkpoint, out, messages_path=live))
    return read_latest(spark, out)
