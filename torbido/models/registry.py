"""The model registry table: stored model versions and their parameters.

A version's parameters are small (feature names, scaler statistics,
coefficients or layer weights) and are brought to the driver to build scoring
expressions; the registry itself is size-checked before collecting.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_VERSIONS = 10_000


@dataclass(frozen=True)
class StoredModel:
    model_name: str
    kind: str
    label: str
    features: list[str]
    scaled: bool
    means: list[float] | None
    stds: list[float] | None
    coefficients: list[float] | None
    intercept: float | None
    layers: list[dict] | None
    trained_at: object

    @property
    def is_linear(self) -> bool:
        return self.kind == "linear"


def _to_model(row) -> StoredModel:
    layers = None
    if row["layers"] is not None:
        layers = [
            {"weights": [list(w) for w in layer["weights"]], "bias": list(layer["bias"]), "activation": layer["activation"]}
            for layer in row["layers"]
        ]
    return StoredModel(
        model_name=row["model_name"],
        kind=row["kind"],
        label=row["label"],
        features=list(row["features"]),
        scaled=bool(row["scaled"]),
        means=None if row["means"] is None else list(row["means"]),
        stds=None if row["stds"] is None else list(row["stds"]),
        coefficients=None if row["coefficients"] is None else list(row["coefficients"]),
        intercept=row["intercept"],
        layers=layers,
        trained_at=row["trained_at"],
    )


def latest(registry: DataFrame, model_name: str) -> StoredModel:
    """The current (latest ``trained_at``) version of ``model_name``."""
    rows = registry.where(F.col("model_name") == model_name).orderBy(F.col("trained_at").desc()).limit(1).collect()
    if not rows:
        raise LookupError(f"no model named {model_name!r} in the registry")
    return _to_model(rows[0])


def versions(registry: DataFrame, model_name: str | None = None) -> list[StoredModel]:
    """Every stored version, or those of one model, deduplicated by (name, time), size-checked."""
    if model_name is not None:
        registry = registry.where(F.col("model_name") == model_name)
    rows = registry.dropDuplicates(["model_name", "trained_at"]).limit(MAX_VERSIONS + 1).collect()
    if len(rows) > MAX_VERSIONS:
        raise ValueError(f"model registry holds more than {MAX_VERSIONS} versions")
    return sorted((_to_model(r) for r in rows), key=lambda m: (m.model_name, m.trained_at))
