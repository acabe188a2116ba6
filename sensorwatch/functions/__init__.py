"""Built-in column expressions: payload parsing, statuses and alert text."""

from sensorwatch.functions.alerts import alert_message, header, printed, sensor_detail, status
from sensorwatch.functions.payload import malformed_reason, parse_payload, payload_schema

__all__ = [
    "alert_message",
    "header",
    "malformed_reason",
    "parse_payload",
    "payload_schema",
    "printed",
    "sensor_detail",
    "status",
]
