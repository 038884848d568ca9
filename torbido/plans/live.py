"""Jobs that follow a message stream: the current values of every machine, and a prediction per report.

Both take any stream with the topic's columns, such as a live topic or archived messages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from torbido.functions.names import column_alias
from torbido.models import registry
from torbido.plans.preparation import catalog_of
from torbido.plans.scoring import FILTERED_LINEAR
from torbido.plans.streams import stored_model
from torbido.plans.usable_cycles import FEED, POLYMER, SCREW, operating_map, setting_level
from torbido.schema import ROLES
from torbido.sources import tables
from torbido.sources.messages import decode_strict
from torbido.sources.versions import newest_version, publish, read_all_versions, read_version
from torbido.streaming.changes import publish_changes, read_current, start_changes
from torbido.streaming.held import held_after_each, held_values, merge_held
from torbido.streaming.runner import run_to_end, start_batches
from torbido.streaming.snapshot import sensor_snapshot
from torbido.streaming.sources import arrival, replay_messages
from torbido.workspace import materialize, new_run_dir

M, TM = ROLES.machine, ROLES.time
POSITION = ("topic", "partition", "offset", "timestamp")


def keep_snapshot(messages: DataFrame, aliases: dict[str, str], table_root: str, checkpoint: str,
                  trigger: str | None = "3 seconds") -> StreamingQuery:
    """Merge each batch of a message stream into the stored table of latest values per machine.

    A merge writes only the machines whose values changed, as one version, so readers
    (:func:`read_snapshot`) never see half of it.  A batch merged again after a failure changes nothing.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        reported = materialize(held_values(batch, aliases), "reported-values")
        before = read_current(batch.sparkSession, table_root)
        if before is not None:
            reported = merge_held(before.join(reported.select(M), M, "left_semi"), reported)
        publish_changes(reported, table_root, [M])

    return start_batches(decode_strict(messages, keep=POSITION), checkpoint, merge, trigger)


def read_snapshot(spark: SparkSession, table_root: str) -> DataFrame:
    """The stored table: per machine, the time of its newest value and the latest value of each sensor."""
    table = read_current(spark, table_root)
    if table is None:
        raise LookupError(f"no complete version under {table_root}")
    sensors = [c for c in table.columns if c != M]
    newest = F.array_max(F.array(*[F.col(c)["measured_at"] for c in sensors]))
    return table.select(M, newest.alias("measured_at"), *[F.col(c)["value"].alias(c) for c in sensors])


def current_snapshot_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each machine's latest sensor values, kept in a table that dashboards can read while the stream runs."""
    catalog, run = catalog_of(spark, tables_dir), new_run_dir(spark, "current-snapshot")
    table = os.path.join(run, "snapshot")
    messages = replay_messages(spark, tables.table_path(tables_dir, "messages"))
    aliases = {s: catalog.alias(s) for s in catalog.names}
    run_to_end(keep_snapshot(messages, aliases, table, os.path.join(run, "checkpoint"), trigger=None))
    return read_snapshot(spark, table)


def predict_each_report(spark: SparkSession, messages: DataFrame, model: registry.StoredModel, out_dir: str,
                        trigger: str | None = "3 seconds", console: bool = False) -> StreamingQuery:
    """Start a query that predicts turbidity anew whenever a machine reports a sensor that ``model`` reads.

    ``out_dir`` holds the predictions (:func:`read_predictions`), the values held per machine
    and the checkpoint; a query started on it again goes on where the last one stopped.
    With ``console`` the predictions are printed as well.
    """
    scorer, aliases = stored_model(model, missing="null"), {s: column_alias(s) for s in model.features}
    held_root, predictions = os.path.join(out_dir, "held"), os.path.join(out_dir, "predictions")

    def predict(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        last = newest_version(session, held_root, before=batch_id)
        before = None if last is None else read_version(session, held_root, last)
        batch.persist()
        try:
            reports = held_after_each(batch, aliases, before, keep=POSITION).dropna(subset=list(aliases.values()))
            publish(scorer.transform(reports).select(
                "topic", "partition", "offset", F.col("timestamp").alias("arrival"), M, F.col(TM).alias("measured_at"),
                "prediction"), predictions, batch_id)
            publish(held_values(batch, aliases, before), held_root, batch_id)
        finally:
            batch.unpersist()
        if console:
            read_version(session, predictions, batch_id).show(truncate=False)

    return start_batches(decode_strict(messages, keep=POSITION), os.path.join(out_dir, "checkpoint"), predict, trigger)


def read_predictions(spark: SparkSession, out_dir: str) -> DataFrame:
    """All predictions that :func:`predict_each_report` has made so far."""
    return read_all_versions(spark, os.path.join(out_dir, "predictions")).drop("version")


def live_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A turbidity prediction for each report of a filtered sensor, from the values its machine then holds."""
    out_dir = new_run_dir(spark, "live-predictions")
    model = registry.latest(tables.model_registry(spark, tables_dir), FILTERED_LINEAR)
    messages = replay_messages(spark, tables.table_path(tables_dir, "messages"))
    run_to_end(predict_each_report(spark, messages, model, out_dir, trigger=None))
    return read_predictions(spark, out_dir)


#: Combinations of settings with fewer cycles than this advise nobody, as single cycles mislead.
LEAST_CYCLES = 5


def clearest_settings(settings: DataFrame) -> DataFrame:
    """Per level of sludge feed, the polymer dose and screw speed that gave the clearest water.

    ``settings`` is a result of :func:`torbido.plans.usable_cycles.operating_map`.
    """
    order = F.struct(F.round("mean_turbidity", 6), -F.col("n"), "polymer_level", "screw_level")
    row = F.struct(F.col("polymer_level").alias("best_polymer_level"), F.col("screw_level").alias("best_screw_level"),
                   F.col("mean_turbidity").alias("best_turbidity"))
    return settings.where(F.col("n") >= LEAST_CYCLES).groupBy("feed_level").agg(
        F.min_by(row, order).alias("best")).select("feed_level", "best.*")


def advise_machines(messages: DataFrame, catalog, best: DataFrame, out_dir: str, trigger: str | None = "3 seconds",
                    console: bool = False) -> StreamingQuery:
    """Start a query that advises each machine on its settings whenever its advice or its present level changes.

    ``best`` has a row per level of sludge feed (see :func:`clearest_settings`).  ``out_dir`` holds the advice
    (:func:`torbido.streaming.changes.read_current`, or ``read_changes`` to send it on) and the checkpoint.
    """
    present = sensor_snapshot(decode_strict(messages, keep=POSITION), [FEED, POLYMER, SCREW], catalog.aliases,
                              arrival(), keys=(M,), pick="latest")

    def advise(batch: DataFrame) -> DataFrame:
        levels = batch.select(M, *[setting_level(catalog, s).alias(f"{name}_level") for s, name in
                                   ((FEED, "feed"), (POLYMER, "polymer"), (SCREW, "screw"))])
        return levels.join(best, "feed_level", "left").select(
            M, "feed_level", "polymer_level", "screw_level", "best_polymer_level", "best_screw_level", "best_turbidity")

    return start_changes(present, os.path.join(out_dir, "advice"), os.path.join(out_dir, "checkpoint"), [M], advise,
                         trigger, console)


def recommend_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per machine, its present settings and those that gave the clearest water at its present sludge feed."""
    catalog, out_dir = catalog_of(spark, tables_dir), new_run_dir(spark, "advice")
    best = materialize(clearest_settings(operating_map(spark, tables_dir)), "clearest-settings")
    messages = replay_messages(spark, tables.table_path(tables_dir, "messages"))
    run_to_end(advise_machines(messages, catalog, best, out_dir, trigger=None))
    return read_current(spark, os.path.join(out_dir, "advice"))
