"""Sensor and rule presets.

Every constant a monitoring job needs lives here as a frozen value: the
topics, JSON field names, limits and the exact labels the alerts print.
Jobs take these as parameters, so a site with other sensors or limits
passes its own presets instead of editing code.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta


@dataclass(frozen=True)
class Sensor:
    """One metric, published as JSON messages on its own topic.

    ``column`` is the name the typed reading gets in our tables;
    ``key_field`` and ``value_field`` are the payload's JSON field names.
    ``limit`` is strict: a reading raises an alert only when above it.
    """

    column: str
    topic: str
    key_field: str
    value_field: str
    limit: int
    label: str
    unit: str
    alert_type: str


# The two sensors of a warehouse. Topic names, JSON field names, labels and
# units are observable in messages and alerts, so they keep their
# Indonesian spelling: suhu = temperature, kelembaban = humidity,
# gudang = warehouse.
TEMPERATURE = Sensor(
    column="temperature",
    topic="sensor-suhu-gudang",
    key_field="gudang_id",
    value_field="suhu",
    limit=80,
    label="Suhu",
    unit="°C",
    alert_type="[Peringatan Suhu Tinggi]",
)
HUMIDITY = Sensor(
    column="humidity",
    topic="sensor-kelembaban-gudang",
    key_field="gudang_id",
    value_field="kelembaban",
    limit=70,
    label="Kelembaban",
    unit="%",
    alert_type="[Peringatan Kelembaban Tinggi]",
)

SENSORS = (TEMPERATURE, HUMIDITY)


@dataclass(frozen=True)
class Rule:
    """A status given to a reading pair when its condition holds.

    ``temperature_high`` / ``humidity_high`` say which measurements must be
    above their limit. Rules are tried in order and the first that holds
    wins. ``header`` is the alert header; ``None`` means the status is not
    reported.
    """

    status: str
    header: str | None
    temperature_high: bool = False
    humidity_high: bool = False


# Status rules in evaluation order, with the exact status labels and alert
# headers that the monitor prints (Indonesian: "high danger, goods at risk",
# "high temperature, normal humidity", "high humidity, safe temperature").
CRITICAL = Rule("Bahaya tinggi! Barang berisiko rusak", "[PERINGATAN KRITIS]", True, True)
TEMPERATURE_ONLY = Rule("Suhu tinggi, kelembaban normal", "[Peringatan Suhu Tinggi]", True, False)
HUMIDITY_ONLY = Rule("Kelembaban tinggi, suhu aman", "[Peringatan Kelembaban Tinggi]", False, True)
# The status of a pair that matches no rule ("safe"); it raises no alert.
SAFE_STATUS = "Aman"

RULES = (CRITICAL, TEMPERATURE_ONLY, HUMIDITY_ONLY)


@dataclass(frozen=True)
class MonitorConfig:
    """Parameters of the combined monitor.

    ``tolerance``: two readings pair when their times differ by at most
    this, both ends inclusive. ``watermark``: how late a reading may arrive
    in a stream and still be joined. ``salts``: how many tasks (and state
    keys) share one warehouse's time bucket in the join; raise it for
    streams in which a few warehouses send most readings.
    """

    temperature: Sensor = TEMPERATURE
    humidity: Sensor = HUMIDITY
    rules: tuple[Rule, ...] = RULES
    safe_status: str = SAFE_STATUS
    tolerance: timedelta = timedelta(seconds=10)
    watermark: timedelta = timedelta(seconds=15)
    salts: int = 1


DEFAULT = MonitorConfig()
