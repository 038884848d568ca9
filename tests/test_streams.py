"""Message decoding, export parsing and streaming snapshots on small built inputs."""

import datetime as dt
import math
import os
import tempfile

from pyspark.sql import functions as F

from torbido.sources import exports as X
from torbido.sources import messages as MSG
from torbido.streaming.runner import check_sensor_list, read_latest, run_to_end, start_table
from torbido.streaming.snapshot import sensor_snapshot
from torbido.streaming.sources import arrival, replay_messages

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def msgs(spark, payloads):
    rows = [(bytearray(p.encode("utf-8")), "t", 0, i, T0 + dt.timedelta(seconds=i), 0) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")


# Made-up payloads covering the decoding edge cases.
PAYLOADS = [
    '{"id":"a","id_macchina":"m","valore":5,"data_registrazione":"2026-03-02T07:18:31.141Z","nome_parametro":"PV01"}',
    '{"id":"b","id_macchina":"m","valore":"0","data_registrazione":"2026-03-02 07:18:31","nome_parametro":"PV01"}',
    '{"id":"c","id_macchina":"m","valore":1.5,"data_registrazione":"2026/03/02 07:18:31","nome_parametro":"PV01"}',
    '{"id":"d","id_macchina":"m","valore":1.5,"data_registrazione":1735689600,"nome_parametro":"PV01","extra":1}',
    '[{"id":"e"}]',
    '{"id":"f","id_macchina":"m","valore":1.5,',
    'plain text',
    '{"id_macchina":"m","valore":2,"data_registrazione":"2026-03-02T07:18:31+02:00","nome_parametro":"PV01"}',
    '{"id":"g","id_macchina":"m","valore":"3,25","data_registrazione":"2026-03-02T07:18:31Z","nome_parametro":"PV01"}',
    '{"id":"h","id_macchina":"m","valore":" 4.5 ","data_registrazione":"2026-03-02T07:18:31Z","nome_parametro":"Velocit\\u00e0"}',
]


def test_permissive_decoding(spark):
    rows = {r["offset"]: r for r in MSG.decode(msgs(spark, PAYLOADS)).collect()}
    assert rows[0]["valore"] == 5.0 and rows[0]["data_registrazione"] == dt.datetime(2026, 3, 2, 7, 18, 31, 141000)
    assert rows[1]["valore"] is None and rows[1]["data_registrazione"] == dt.datetime(2026, 3, 2, 7, 18, 31)
    assert rows[2]["data_registrazione"] is None and rows[2]["valore"] == 1.5
    assert rows[3]["data_registrazione"].year == 2025
    assert all(rows[k]["id"] is None for k in (4, 5, 6))
    assert rows[7]["data_registrazione"] == dt.datetime(2026, 3, 2, 5, 18, 31)
    assert rows[9]["nome_parametro"] == "Velocità" and rows[9]["valore"] is None
    lenient = {r["offset"]: r for r in MSG.decode(msgs(spark, PAYLOADS), lenient=True).collect()}
    assert lenient[1]["valore"] == 0.0 and lenient[9]["valore"] == 4.5 and lenient[8]["valore"] is None


def test_quarantine_reasons(spark):
    got = {r["offset"]: r["reason"] for r in MSG.classify(MSG.decode_strict(msgs(spark, PAYLOADS))).collect()}
    assert got == {0: None, 1: None, 2: "bad_time", 3: "bad_time", 4: "not_object", 5: "not_object",
                   6: "not_object", 7: "missing_field", 8: "bad_value", 9: None}


def test_export_lines(spark):
    header = X.HEADER
    # Made-up export lines: good rows, a quoted field with a comma, a decimal comma,
    # a bad date, a cut-off line, a blank line and a carriage return.
    lines = [
        ("f1", 1, "﻿" + header + "\r"),
        ("f1", 2, 'a,m,3.5,2026-03-02T07:18:31.141Z,,2026-03-02 07:18:31,"PV01, x",number\r'),
        ("f1", 3, 'b,m,"3,25",2026-03-02T07:18:31.141Z,,,PV01,number'),
        ("f1", 4, "c,m,1,02/03/2026 07:18,,,PV01,number"),
        ("f1", 5, "d,m,1,2026-03-02 07:18:31"),
        ("f1", 6, "   "),
        ("f1", 7, "e,m,NaN,,,,PV01,number"),
        ("f1", 8, 'g,m,2,,,,PV01,number,"' + "x" * 5000 + '"'),
        ("f2", 1, "id,machine"),
        ("f2", 2, "h,m,1,,,,PV01,number"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    parsed = {(r["file_name"], r["line_no"]): r for r in X.parse_export_lines(df).collect()}
    assert parsed[("f1", 2)]["reason"] is None and parsed[("f1", 2)]["nome_parametro"] == "PV01, x"
    assert parsed[("f1", 2)]["createdAt"] is None and parsed[("f1", 2)]["valore"] == 3.5
    assert parsed[("f1", 3)]["reason"] == "bad_value"
    assert parsed[("f1", 4)]["reason"] == "bad_time"
    assert parsed[("f1", 5)]["reason"] == "field_count"
    assert ("f1", 6) not in parsed
    assert parsed[("f1", 7)]["reason"] is None and math.isnan(parsed[("f1", 7)]["valore"])
    assert parsed[("f1", 8)]["reason"] == "field_count"
    assert parsed[("f2", 2)]["reason"] == "bad_header"


def _batches_dir(spark):
    """Three message files, one per micro-batch, as in the snapshot worked example."""
    root = tempfile.mkdtemp(prefix="torbido-snap-")
    t = lambda s: f"2026-03-02T00:00:{s:02d}Z"
    batches = [
        [("a", 1.0, t(1))],
        [("a", 2.0, t(2)), ("b", 10.0, t(2))],
        [("a", 0.0, t(0)), ("b", None, t(3))],
    ]
    off = 0
    for i, batch in enumerate(batches):
        payloads = []
        for s, v, when in batch:
            val = "null" if v is None else repr(v)
            payloads.append(f'{{"id":"r{off + len(payloads)}","id_macchina":"m","valore":{val},"data_registrazione":"{when}","nome_parametro":"{s}"}}')
        df = msgs(spark, payloads).withColumn("offset", F.col("offset") + off).withColumn(
            "timestamp", F.col("timestamp") + F.expr(f"INTERVAL {10 * i} SECONDS"))
        off += len(payloads)
        df.coalesce(1).write.parquet(os.path.join(root, f"batch{i}"))
    return root


def test_snapshot_picks_across_micro_batches(spark):
    root = _batches_dir(spark)
    expected = {"first": (1.0, 10.0), "earliest": (0.0, 10.0), "latest": (2.0, 10.0)}
    for pick, want in expected.items():
        stream = replay_messages(spark, os.path.join(root, "batch*"), max_files_per_trigger=1)
        decoded = MSG.decode(stream, lenient=True, keep=("timestamp", "partition", "offset"))
        snap = sensor_snapshot(decoded, ["a", "b"], {"a": "a", "b": "b"}, arrival(), pick=pick)
        out = os.path.join(root, f"out-{pick}")
        run_to_end(start_table(snap, out, os.path.join(root, f"ck-{pick}")))
        row = read_latest(spark, out).first()
        assert (row["a"], row["b"]) == want, pick


def test_restart_refuses_a_different_sensor_list(spark):
    ck = os.path.join(tempfile.mkdtemp(prefix="torbido-ck-"), "checkpoint")
    check_sensor_list(spark, ck, ["a", "b"])
    check_sensor_list(spark, ck, ["a", "b"])
    try:
        check_sensor_list(spark, ck, ["a", "c"])
    except ValueError:
        pass
    else:
        raise AssertionError("a different sensor list must be refused")


def _python_parse(lines):
    """Brute-force reading of export lines with Python's csv module."""
    import csv
    import re
    header = X.HEADER
    files = {}
    for f, n, line in lines:
        files.setdefault(f, {})[n] = line
    out = {}
    iso = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z$")
    plain = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
    dec = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)$")
    def clean(s):
        s = s[:-1] if s.endswith("\r") else s
        return s[1:] if s.startswith("﻿") else s
    for f, rows in files.items():
        ok_header = clean(rows.get(1, "")) == header
        for n, raw in rows.items():
            line = clean(raw)
            if n == 1 or line.strip() == "":
                continue
            fields = next(csv.reader([line], quotechar='"', doublequote=True, strict=False))
            if not ok_header:
                out[(f, n)] = "bad_header"
            elif len(fields) != 8:
                out[(f, n)] = "field_count"
            elif not (fields[2] in ("", "NaN") or dec.match(fields[2])):
                out[(f, n)] = "bad_value"
            elif not all(t == "" or iso.match(t) or plain.match(t) for t in fields[3:6]):
                out[(f, n)] = "bad_time"
            else:
                out[(f, n)] = fields
    return out


def test_export_parsing_matches_python_csv(spark, sf001, odd_dir):
    from torbido.sources import tables
    for d in (sf001, odd_dir):
        lines = tables.export_lines(spark, d)
        want = _python_parse([(r["file_name"], r["line_no"], r["line"]) for r in lines.collect()])
        got = {(r["file_name"], r["line_no"]): r for r in X.parse_export_lines(lines).collect()}
        assert set(got) == set(want)
        for k, w in want.items():
            g = got[k]
            if isinstance(w, str):
                assert g["reason"] == w, (k, g["reason"], w)
                continue
            assert g["reason"] is None, (k, g["reason"])
            for name, text in zip(("id", "id_macchina"), w[:2]):
                assert g[name] == (text or None)
            assert g["nome_parametro"] == (w[6] or None) and g["tipo_dato"] == (w[7] or None)
            v = w[2]
            if v == "":
                assert g["valore"] is None
            elif v == "NaN":
                assert math.isnan(g["valore"])
            else:
                assert g["valore"] == float(v)


def test_live_scoring_runs_on_a_trigger_until_stopped(spark, sf001):
    import time
    from torbido.plans import streams
    from torbido.plans.preparation import catalog_of
    catalog = catalog_of(spark, sf001)
    query, out = streams.score_stream(spark, sf001, "filtered_ridge", catalog.filtered, keys=("id_macchina",),
                                      pick="latest", strict=True, missing="null", trigger="1 second")
    try:
        deadline = time.time() + 120
        while time.time() < deadline and (query.lastProgress is None or query.lastProgress["numInputRows"] == 0):
            time.sleep(1)
        assert query.isActive
        assert read_latest(spark, out).count() > 0
    finally:
        query.stop()
    assert not query.isActive


def test_live_window_stats_release_old_windows(spark, sf001):
    from torbido.plans import streams
    from torbido.plans.preparation import catalog_of
    root = tempfile.mkdtemp(prefix="torbido-live-")
    catalog = catalog_of(spark, sf001)
    decoded = streams._decoded_stream(spark, sf001, strict=True)
    live = streams.live_window_stats(decoded, catalog.names)
    q = (live.writeStream.outputMode("append").format("parquet").option("checkpointLocation", os.path.join(root, "ck"))
         .trigger(availableNow=True).start(os.path.join(root, "out")))
    q.awaitTermination()
    emitted = spark.read.parquet(os.path.join(root, "out"))
    latest = MSG.decode_strict(spark.read.parquet(os.path.join(sf001, "messages.parquet"))).agg(
        F.max("data_registrazione")).first()[0]
    assert emitted.count() > 0
    # Append mode emits a window only once the watermark (latest time - 2 hours) has passed its end.
    assert emitted.agg(F.max("window_end")).first()[0] <= latest - dt.timedelta(hours=2)


def test_saved_network_scores_a_stream(spark, sf001):
    import numpy as np
    from torbido.models.model import load_named, network_model, publish_model
    from torbido.models.neural import init_layers
    from torbido.plans import streams
    from torbido.plans.preparation import catalog_of
    catalog = catalog_of(spark, sf001)
    feats = [catalog.alias(f) for f in catalog.filtered]
    layers = [{"weights": l["weights"].tolist(), "bias": l["bias"].tolist(), "activation": l["activation"]}
              for l in init_layers(len(feats), (8, 4), 1)]
    root = tempfile.mkdtemp(prefix="torbido-saved-")
    publish_model(spark, root, "net", network_model(feats, [0.0] * len(feats), [1.0] * len(feats), layers))
    query, out = streams.score_stream(spark, sf001, None, catalog.filtered, keys=("id_macchina",), pick="latest",
                                      strict=True, model=load_named(spark, root, "net"))
    run_to_end(query)
    rows = read_latest(spark, out).collect()
    assert len(rows) > 0
    from torbido.functions.predict import forward
    for r in rows:
        x = [r[f] for f in feats]
        if any(v is None for v in x):
            assert r["prediction"] is None
        else:
            assert math.isclose(r["prediction"], float(forward(layers, np.array([x]))[0]), rel_tol=1e-9, abs_tol=1e-9)


def test_stream_scoring_rejects_a_different_sensor_list(spark, sf001):
    import pytest
    from torbido.plans import streams
    from torbido.plans.preparation import catalog_of
    catalog = catalog_of(spark, sf001)
    with pytest.raises(ValueError):
        streams.score_stream(spark, sf001, "filtered_ridge", catalog.standard)


def test_only_whole_objects_with_numbers_and_times_are_decoded(spark):
    # Made-up payloads.
    payloads = ['{"id":"a","valore":"NaN"}', '{"id":"b","valore":"Infinity","createdAt":"2026"}', '{"id":"c"} trailing',
                '{"id":"d"}{"id":"e"}', '{"id":"f","valore":1.5,"createdAt":60}', '{"id":"g","createdAt":"2026-03-02 00:00:01"}']
    messages = spark.createDataFrame([(0, i, p.encode()) for i, p in enumerate(payloads)], "partition int, offset long, value binary")
    seconds = F.unix_timestamp("createdAt")
    for decoded in (MSG.decode(messages), MSG.decode(messages, lenient=True)):
        got = [tuple(r) for r in decoded.orderBy("offset").select("id", "valore", seconds).collect()]
        assert got == [("a", None, None), ("b", None, None), (None, None, None), (None, None, None), ("f", 1.5, 60),
                       ("g", None, 1772409601)]
    strict = MSG.classify(MSG.decode_strict(messages)).orderBy("offset").collect()
    assert [r["valore"] for r in strict] == [None, None, None, None, 1.5, None]
    assert [r["reason"] == "not_object" for r in strict] == [False, False, True, True, False, False]


def test_scoring_takes_any_stream(spark, sf001, tmp_path):
    from torbido.plans import streams
    from torbido.plans.preparation import catalog_of
    from torbido.plans.scoring import FILTERED_LINEAR
    messages = spark.read.parquet(os.path.join(sf001, "messages.parquet"))
    messages.write.parquet(str(tmp_path / "own"))
    own = spark.readStream.schema(messages.schema).parquet(str(tmp_path / "own"))
    sensors = catalog_of(spark, sf001).filtered
    query, out = streams.score_stream(spark, sf001, FILTERED_LINEAR, sensors, keys=("id_macchina",), pick="latest",
                                      strict=True, missing="null", stream=own)
    run_to_end(query)
    got = sorted(map(repr, read_latest(spark, out).collect()))
    query, out = streams.score_stream(spark, sf001, FILTERED_LINEAR, sensors, keys=("id_macchina",), pick="latest",
                                      strict=True, missing="null")
    run_to_end(query)
    assert got == sorted(map(repr, read_latest(spark, out).collect())) and got
    query, _ = streams.score_stream(spark, sf001, FILTERED_LINEAR, sensors, stream=own, console=True)
    run_to_end(query)


def test_restarted_scoring_equals_one_run(spark, sf001):
    from torbido.plans import streams
    restarted = sorted(map(repr, streams.score_stream_restart(spark, sf001).collect()))
    assert restarted == sorted(map(repr, streams.score_stream_latest_by_machine(spark, sf001).collect())) and restarted
