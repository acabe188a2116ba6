"""Column expressions for statuses, headers and alert text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorwatch.config import HUMIDITY, TEMPERATURE, Rule, Sensor

NONE_TEXT = "None"  # how a missing measurement is printed in alert text


def above(value: Column, limit: int) -> Column:
    """Strictly above the limit. A null value is null here, which every
    ``when`` treats as false, so a missing reading never counts as high."""
    return value > F.lit(limit)


def status(
    temperature: Column,
    humidity: Column,
    rules: Sequence[Rule],
    safe_status: str,
    temperature_limit: int = TEMPERATURE.limit,
    humidity_limit: int = HUMIDITY.limit,
) -> Column:
    """The status of the first rule that holds, else ``safe_status``."""
    t_high = above(temperature, temperature_limit)
    h_high = above(humidity, humidity_limit)
    expr = None
    for rule in rules:
        cond = F.lit(True)
        if rule.temperature_high:
            cond = cond & t_high
        if rule.humidity_high:
            cond = cond & h_high
        expr = F.when(cond, rule.status) if expr is None else expr.when(cond, rule.status)
    return F.lit(safe_status) if expr is None else expr.otherwise(safe_status)


def header(status_col: Column, rules: Sequence[Rule]) -> Column:
    """The alert header of a status; null for a status that is not reported."""
    expr = None
    for rule in rules:
        if rule.header is None:
            continue
        cond = status_col == rule.status
        expr = F.when(cond, rule.header) if expr is None else expr.when(cond, rule.header)
    return F.lit(None).cast("string") if expr is None else expr


def printed(value: Column) -> Column:
    """A value as text the way the alert prints it: null becomes ``None``."""
    return F.coalesce(value.cast("string"), F.lit(NONE_TEXT))


def alert_message(
    header_col: Column,
    warehouse_id: Column,
    temperature: Column,
    humidity: Column,
    status_col: Column,
    temperature_sensor: Sensor = TEMPERATURE,
    humidity_sensor: Sensor = HUMIDITY,
) -> Column:
    """The four-line alert text, lines joined by a line feed, none trailing.

    ``<header> Gudang <id>:`` then the two measurements with their units and
    the status, each indented by two spaces and a dash.
    """
    return F.concat_ws(
        "\n",
        F.concat(header_col, F.lit(" Gudang "), printed(warehouse_id), F.lit(":")),
        F.concat(
            F.lit(f"  - {temperature_sensor.label}: "), printed(temperature), F.lit(temperature_sensor.unit)
        ),
        F.concat(F.lit(f"  - {humidity_sensor.label}: "), printed(humidity), F.lit(humidity_sensor.unit)),
        F.concat(F.lit("  - Status: "), printed(status_col)),
    )


def sensor_detail(sensor: Sensor, value: Column) -> Column:
    """Detail text of a single-sensor alert, e.g. ``Suhu: 85°C``."""
    return F.concat(F.lit(f"{sensor.label}: "), value.cast("string"), F.lit(sensor.unit))


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
