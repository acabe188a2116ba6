"""Sources: replay tables, file streams and Kafka topics of sensor messages."""

from sensorwatch.sources.messages import (
    COMMITTED_OFFSETS,
    HUMIDITY_MESSAGES,
    MESSAGE_SCHEMA,
    TEMPERATURE_MESSAGES,
    WAREHOUSES,
    decode_readings,
    read_message_folder_stream,
    read_message_stream,
    read_messages,
    read_table,
    read_topic,
    table_path,
)

__all__ = [
    "COMMITTED_OFFSETS",
    "HUMIDITY_MESSAGES",
    "MESSAGE_SCHEMA",
    "TEMPERATURE_MESSAGES",
    "WAREHOUSES",
    "decode_readings",
    "read_message_folder_stream",
    "read_message_stream",
    "read_messages",
    "read_table",
    "read_topic",
    "table_path",
]
