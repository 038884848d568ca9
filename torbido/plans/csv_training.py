"""Training the turbidity model straight from a directory of CSV files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from torbido.catalog import SensorCatalog
from torbido.models.metrics import regression_metrics
from torbido.models.model import load_model, publish_model
from torbido.models.neural import NetworkConfig
from torbido.operators.current import latest_versions, machine_readings
from torbido.plans.cycles import M, cycles
from torbido.plans.modelling import TrainConfig, fit_network, train_linear
from torbido.plans.usable_cycles import valid
from torbido.sources.csv_files import scan_readings
from torbido.sources.set_aside import set_aside
from torbido.workspace import materialize, models_dir, new_run_dir


def train_from_directory(spark: SparkSession, directory: str, catalog: SensorCatalog, linear: TrainConfig | None = None,
                         network: NetworkConfig | None = None, model_name: str = "turbidity", model_dir: str | None = None,
                         encoding: str = "UTF-8", out_dir: str | None = None) -> DataFrame:
    """Train the linear model and the network on the readings in ``directory`` and save the better one.

    All CSV files of the directory are read (see :func:`torbido.sources.csv_files.scan_readings`); lines that don't fit
    are set aside in ``out_dir`` with a reason.  Both models learn from the same cycles with valid values of all sensors, split
    in the same way.  The one with the lower test rmse is saved as ``model_name`` with its features and scaler and replaces an
    earlier model of that name; on a tie, or without test cycles, it is the linear one.

    Returns a row per training_type (lr and nn): n_train, n_test, rmse, mae, r2 and saved.
    """
    linear, network = linear or TrainConfig(scenario="standard", model_name=None), network or NetworkConfig()
    if not model_name:
        raise ValueError("the better model needs a name to be saved under")
    if linear.model_name is not None:
        raise ValueError("name the saved model by model_name, not in the linear configuration")
    readings, _ = set_aside(scan_readings(spark, directory, encoding),
                            out_dir or os.path.join(new_run_dir(spark, "csv-readings"), "lines"))
    usable = materialize(cycles(machine_readings(latest_versions(readings)), catalog), "cycles").where(
        valid(catalog, catalog.names))
    if usable.isEmpty():
        raise ValueError(f"{directory} has no cycle with valid values of all sensors")

    features, keys = catalog.non_label_by_name, [M, "cycle_start"]
    models = {"lr": train_linear(spark, usable, catalog, features, linear, keys).model}
    models["nn"], _, test = fit_network(usable, catalog, features, network, keys)
    n_train = usable.count() - test.count()
    found = {kind: regression_metrics(model.transform(test), "label", "prediction", ["n", "rmse", "mae", "r2"]).first()
             for kind, model in models.items()}
    errors = {kind: m["rmse"] for kind, m in found.items()}
    best = "nn" if errors["lr"] is not None and errors["nn"] < errors["lr"] else "lr"
    load_model(publish_model(spark, model_dir or models_dir(spark), model_name, models[best]))
    return spark.createDataFrame(
        [(kind, n_train, int(m["n"]), m["rmse"], m["mae"], m["r2"], kind == best) for kind, m in found.items()],
        "training_type string, n_train bigint, n_test bigint, rmse double, mae double, r2 double, saved boolean")
