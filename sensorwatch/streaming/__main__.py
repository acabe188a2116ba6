"""Run the monitors continuously against Kafka.

    python -m sensorwatch.streaming --bootstrap kafka:9092 --work hdfs:///sensorwatch

Starts the combined monitor and both single-sensor monitors on the two
sensor topics and waits until any of them stops. Under ``--work`` each
monitor keeps its checkpoint and appends its alerts (the combined monitor
also its text report and, per micro-batch, a commit per topic partition),
so a restart with the same ``--work`` continues where
it stopped, neither losing nor repeating alerts. ``--console`` prints the
single-sensor alerts instead of storing them, and the combined monitor's beside
storing them. ``--processing-time`` pairs readings by the time they are read, for
devices whose messages carry no useful time.
"""

from __future__ import annotations

import argparse
import os

from sensorwatch.config import DEFAULT, MonitorConfig
from sensorwatch.session import build_session
from sensorwatch.sources.messages import read_topic
from sensorwatch.streaming.monitors import start_combined_monitor, start_sensor_monitor
from sensorwatch.streaming.runner import ROCKSDB, await_any


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="sensorwatch.streaming", description="Run the monitors on Kafka.")
    parser.add_argument("--bootstrap", required=True, help="Kafka bootstrap servers")
    parser.add_argument("--work", required=True, help="shared folder for checkpoints and outputs")
    parser.add_argument("--starting-offsets", default="latest", help="latest, earliest or Kafka's JSON form")
    parser.add_argument("--min-partitions", type=int, help="split Kafka partitions into at least this many tasks")
    parser.add_argument("--console", action="store_true", help="print alerts; single-sensor ones are then not stored")
    parser.add_argument("--processing-time", action="store_true", help="stamp readings with the time they are read")
    parser.add_argument(
        "--watermark-policy",
        choices=("min", "max"),
        default="min",
        help="max keeps join state bounded when one topic goes silent, dropping more late readings",
    )
    parser.add_argument(
        "--state-store",
        choices=("default", "rocksdb"),
        default="default",
        help="rocksdb keeps large join state off the JVM heap; default: the cluster's provider",
    )
    parser.add_argument("--salts", type=int, default=1, help="split each warehouse's time bucket this many ways")
    parser.add_argument("--master", help="Spark master; default: from spark-submit")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> None:
    args = parse_args(argv)
    spark = build_session(args.master)
    options = {"minPartitions": str(args.min_partitions)} if args.min_partitions else {}

    def topic(sensor):
        return read_topic(spark, args.bootstrap, sensor.topic, args.starting_offsets, options)

    work = args.work
    start_combined_monitor(
        topic(DEFAULT.temperature),
        topic(DEFAULT.humidity),
        checkpoint=os.path.join(work, "combined", "checkpoint"),
        alerts_path=os.path.join(work, "combined", "alerts"),
        report_path=os.path.join(work, "combined", "report"),
        commits_path=os.path.join(work, "combined", "commits"),
        config=MonitorConfig(salts=args.salts),
        watermark_policy=args.watermark_policy,
        time=None if args.processing_time else "timestamp",
        printed=args.console,
        state_store=ROCKSDB if args.state_store == "rocksdb" else None,
    )
    for sensor in (DEFAULT.temperature, DEFAULT.humidity):
        start_sensor_monitor(
            topic(sensor),
            sensor,
            checkpoint=os.path.join(work, sensor.column, "checkpoint"),
            path=None if args.console else os.path.join(work, sensor.column, "alerts"),
        )
    await_any(spark)


if __name__ == "__main__":
    main()
