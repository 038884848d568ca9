"""The sensor catalogue: which sensors exist, their order, ranges and the label.

The catalogue is a fixed dimension table (one row per sensor).  It is brought
to the driver once, behind a size check, because sensor names become column
names and feature lists.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from torbido.functions.names import column_alias

# A catalogue larger than this is not a sensor list; refuse to collect it.
MAX_SENSORS = 4096

# The plant's canonical sensor listing, the column order of wide tables.
# Catalogue sensors not listed here follow, in code-point order of name.
SENSOR_LISTING_ORDER = (
    "PV01_VelocitàTamburo",
    "PV02_VelocitàCoclea",
    "PV05_PortataFango",
    "PV06_PortataPolimero",
    "PV16_TorbiditàAcquaChiarita",
    "PV35_TitoloPolimero",
    "PV03_PressioneMandata",
    "PV04_CorrenteDecanter",
    "PV07_VibrazioneCuscinetti",
    "PV08_TempCuscinettoLatoIngresso",
    "PV09_TempCuscinettoLatoUscita",
    "PV10_VelocitàDifferenziale",
    "PV15_TorbiditàFangoIngresso",
    "PV17_UmiditàPanello",
    "PV28_PotenzaAttiva",
    "PV29_EnergiaCumulata",
    "PV31_CorrenteLinea",
    "PV32_GpsLatitudine",
    "PV33_GpsLongitudine",
    "PV34_LivelloVasca",
    "PV38_StatoMarcia",
)


@dataclass(frozen=True)
class Sensor:
    name: str
    alias: str
    low: float | None
    high: float | None
    standard_order: int | None
    filtered_order: int | None
    is_label: bool


@dataclass(frozen=True)
class SensorCatalog:
    """Sensors in the canonical listing order."""

    sensors: tuple[Sensor, ...]

    @property
    def names(self) -> list[str]:
        return [s.name for s in self.sensors]

    @property
    def aliases(self) -> dict[str, str]:
        return {s.name: s.alias for s in self.sensors}

    def alias(self, name: str) -> str:
        return self.aliases[name]

    @property
    def label(self) -> str:
        labels = [s.name for s in self.sensors if s.is_label]
        if len(labels) != 1:
            raise ValueError(f"catalogue must mark exactly one label sensor, found {labels}")
        return labels[0]

    @property
    def filtered(self) -> list[str]:
        """The filtered feature list, in its configured order."""
        rows = sorted((s for s in self.sensors if s.filtered_order is not None), key=lambda s: s.filtered_order)
        return [s.name for s in rows]

    @property
    def standard(self) -> list[str]:
        """The standard feature list, in its configured order."""
        rows = sorted((s for s in self.sensors if s.standard_order is not None), key=lambda s: s.standard_order)
        return [s.name for s in rows]

    @property
    def non_label_by_name(self) -> list[str]:
        """Every sensor but the label, in code-point order of name."""
        return sorted(s.name for s in self.sensors if not s.is_label)

    def ranges(self) -> dict[str, tuple[float | None, float | None]]:
        return {s.name: (s.low, s.high) for s in self.sensors}


def _listing_key(name: str):
    if name in SENSOR_LISTING_ORDER:
        return (0, SENSOR_LISTING_ORDER.index(name), "")
    return (1, 0, name)


def load_catalog(catalog_df: DataFrame) -> SensorCatalog:
    """Collect the catalogue (size-checked) and order it by the canonical listing."""
    small = catalog_df.select(
        "nome_parametro", "low", "high", "standard_order", "filtered_order", "is_label"
    ).where(F.col("nome_parametro").isNotNull()).limit(MAX_SENSORS + 1)
    rows = sorted(small.collect(), key=lambda r: _listing_key(r["nome_parametro"]))
    if len(rows) > MAX_SENSORS:
        raise ValueError(f"sensor catalogue has more than {MAX_SENSORS} rows")
    sensors = tuple(
        Sensor(
            name=r["nome_parametro"],
            alias=column_alias(r["nome_parametro"]),
            low=r["low"],
            high=r["high"],
            standard_order=r["standard_order"],
            filtered_order=r["filtered_order"],
            is_label=bool(r["is_label"]),
        )
        for r in rows
    )
    aliases = [s.alias for s in sensors]
    if len(set(aliases)) != len(aliases):
        raise ValueError("two catalogue sensors fold to the same column name")
    return SensorCatalog(sensors)
