"""sensorwatch: warehouse climate monitoring on Spark.

Temperature and humidity sensors publish JSON readings on two topics. The
jobs here decode those messages, pair the readings of each warehouse that
were taken close together in time, classify each pair by threshold rules
and report the unsafe ones, in batch over stored history or continuously
with Structured Streaming. Everything is built from DataFrame and
Structured Streaming built-ins.
"""

from sensorwatch.config import DEFAULT, HUMIDITY, RULES, TEMPERATURE, MonitorConfig, Rule, Sensor

__all__ = ["DEFAULT", "HUMIDITY", "RULES", "TEMPERATURE", "MonitorConfig", "Rule", "Sensor"]
