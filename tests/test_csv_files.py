"""Reading files of readings written as CSV, misfits included."""

import datetime as dt
import math

import pytest

from torbido.models.neural import NetworkConfig
from torbido.plans.csv_training import train_from_directory
from torbido.plans.modelling import TrainConfig
from torbido.plans.preparation import catalog_of
from torbido.sources.csv_files import scan_readings
from torbido.sources.set_aside import set_aside

HEADER = "id,id_macchina,valore,data_registrazione,createdAt,updatedAt,nome_parametro,tipo_dato"
T = "2026-03-02T08:00:00.123456Z"


def write(folder, **files):
    """Made-up export files, some lines of them broken."""
    folder.mkdir()
    for name, lines in files.items():
        (folder / f"{name}.csv").write_text("\n".join([HEADER, *lines]) + "\n", encoding="utf-8")
    return str(folder)


def test_lines_that_do_not_fit_are_set_aside(spark, tmp_path):
    path = write(tmp_path / "in",
                 a=[f"r1,m1,1.5,{T},{T},,PV16_TorbiditàAcquaChiarita,number", 'r2,m1,NaN,2026-03-02 08:00:00,,,"a ""b"", c",',
                    ",,,,,,,", f"r3,m1,2e-3,{T},,, PV01 ,number"],
                 b=[f"r4,m1,n/d,{T},,,PV01,number", "r5,m1,1,02/03/2026,,,PV01,number", "r6,m1,1", f"r7,m1,1,{T},,,PV01,number,9", "",
                    'r8,m1,"3,25",,,,PV01,number'],
                 empty=[])
    accepted, rejected = set_aside(scan_readings(spark, path), str(tmp_path / "out"))
    found = {r.id: r for r in accepted.collect()}
    moment = dt.datetime(2026, 3, 2, 8, 0, 0, 123456)
    assert found.keys() == {"r1", "r2", "r3", None}
    assert tuple(found["r1"])[2:8] == (1.5, moment, moment, None, "PV16_TorbiditàAcquaChiarita", "number")
    assert math.isnan(found["r2"].valore) and found["r2"].nome_parametro == 'a "b", c' and found["r2"].tipo_dato is None
    assert (found["r3"].valore, found["r3"].nome_parametro) == (0.002, " PV01 ")
    assert {r.line.split(",")[0]: r.reason for r in rejected.collect()} == {
        "r4": "bad_value", "r5": "bad_time", "r6": "field_count", "r7": "field_count", "r8": "bad_value"}
    assert all(r.file.endswith("b.csv") for r in rejected.collect())


def test_a_file_with_other_columns_stops_the_job(spark, tmp_path):
    path = write(tmp_path / "in", a=[f"r1,m1,1.5,{T},,,PV01,number"])
    (tmp_path / "in" / "b.csv").write_text("id,valore,id_macchina,x,y,z,a,b\nr1,1,m,,,,,\n")
    with pytest.raises(Exception, match="(?i)header"):
        scan_readings(spark, path).collect()


def test_configuration_is_checked_before_reading(spark, sf0001, tmp_path):
    catalog = catalog_of(spark, sf0001)
    for wrong in ({"model_name": ""}, {"linear": TrainConfig(model_name="other")}):
        with pytest.raises(ValueError):
            train_from_directory(spark, "/no/such/folder", catalog, **wrong)
    path = write(tmp_path / "in", a=[f"r1,m1,1.5,{T},,,{catalog.label},number"])
    with pytest.raises(ValueError, match="no cycle"):
        train_from_directory(spark, path, catalog)


def test_the_better_model_is_saved_by_name(spark, sf0001, tmp_path):
    """Made-up cycles whose turbidity is the distance of a sensor from the middle of its range, which no line fits."""
    from torbido.models.model import feature_columns, load_named
    catalog = catalog_of(spark, sf0001)
    lines = []
    for i in range(260):
        time = dt.datetime(2026, 3, 2) + dt.timedelta(minutes=10 * i)
        for s in catalog.sensors:
            share = (i * 37 % 100) / 100 if s.name == catalog.filtered[0] else 0.5
            share = 2 * abs((i * 37 % 100) / 100 - 0.5) if s.is_label else share
            lines.append(f"{i}-{s.alias},m1,{s.low + share * (s.high - s.low)},{time.isoformat()}Z,,,{s.name},number")
    path = write(tmp_path / "in", a=lines[:999], b=lines[999:])
    found = {r.training_type: r for r in train_from_directory(
        spark, path, catalog, network=NetworkConfig(epochs=40, learning_rate=0.01), model_dir=str(tmp_path / "models")).collect()}
    assert found["nn"].saved and not found["lr"].saved and found["nn"].rmse < found["lr"].rmse
    assert {r.n_train + r.n_test for r in found.values()} == {260} and found["lr"].n_test == found["nn"].n_test > 0
    model = load_named(spark, str(tmp_path / "models"), "turbidity")
    assert feature_columns(model) == [catalog.alias(s) for s in catalog.non_label_by_name]
