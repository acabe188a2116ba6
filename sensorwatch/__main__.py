"""Run a job from the command line.

    python -m sensorwatch JOB DATA_DIR [--out PATH] [--master URL] [--show N]

``DATA_DIR`` holds the message tables (``temp_messages.parquet``,
``humidity_messages.parquet``) and the registers (``warehouses.parquet``,
``committed_offsets.parquet``). The result is written as Parquet to
``--out``, or its first rows are printed.
"""

from __future__ import annotations

import argparse

from sensorwatch.plans import (
    conditions,
    exposure,
    health,
    ingest,
    live_reads,
    monitor,
    notifications,
    offsets,
    publish,
    quality,
    registry,
    relocation,
    reports,
    storage,
    summaries,
    usual,
)
from sensorwatch.session import build_session
from sensorwatch.streaming import backfill
from sensorwatch.streaming import monitors as streams

JOBS = {
    "decode_temperature": monitor.decode_temperature,
    "decode_humidity": monitor.decode_humidity,
    "pair_readings": monitor.reading_pairs,
    "classify_status": monitor.pair_statuses,
    "combined_monitor": monitor.combined_monitor,
    "combined_monitor_stream": streams.combined_monitor_stream,
    "combined_monitor_processing_time": live_reads.combined_monitor_processing_time,
    "alert_report": monitor.alert_report,
    "pairs_with_missing_measurement": monitor.pairs_with_missing_measurement,
    "unpaired_readings": monitor.unpaired,
    "stamp_processing_time": monitor.stamp_processing_time,
    "temperature_monitor": streams.temperature_monitor,
    "humidity_monitor": streams.humidity_monitor,
    "run_all_monitors": streams.run_all_monitors,
    "unsafe_warehouses": summaries.unsafe_warehouses,
    "status_mix": summaries.status_mix,
    "alerts_per_hour": summaries.alerts_per_hour,
    "daily_sensor_stats": summaries.daily_sensor_stats,
    "temperature_quantiles": summaries.temperature_quantiles,
    "distinct_warehouses": summaries.distinct_warehouses_per_day,
    "silent_warehouses": registry.silent_warehouses,
    "unknown_warehouse_readings": registry.unknown_warehouse_readings,
    "enriched_alerts": registry.enriched_alerts,
    "consumer_lag": offsets.consumer_lag,
    "resume_after_restart": offsets.resume_alerts,
    "replay_dedup": quality.replay_dedup,
    "quarantine_bad_messages": quality.quarantine_bad_messages,
    "late_readings": quality.late_readings,
    "watermark_drops": live_reads.watermark_drops,
    "latest_conditions": conditions.latest_conditions,
    "publish_readings": publish.published_readings,
    "sensor_silences": health.sensor_silences,
    "alert_streaks": health.alert_streaks,
    "malformed_per_day": quality.malformed_per_day,
    "alerts_per_hour_stream": streams.alerts_per_hour_stream,
    "latest_conditions_stream": streams.latest_conditions_stream,
    "top_unsafe_warehouses_per_month": summaries.top_unsafe_warehouses_per_month,
    "high_temperature": monitor.high_temperature,
    "high_humidity": monitor.high_humidity,
    "pair_readings_stream": streams.reading_pairs_stream,
    "latest_conditions_backfill": backfill.latest_conditions_backfill,
    "combined_monitor_backfill": backfill.combined_monitor_backfill,
    "unsafe_hours": exposure.unsafe_hours,
    "relocation_targets": relocation.relocation_targets,
    "device_reports": reports.device_reports,
    "alert_notifications": notifications.alert_notifications,
    "suspect_readings": usual.suspect_readings,
    "repair_warehouse_ids": registry.repair_warehouse_ids,
    "temperature_forecast": usual.temperature_forecast,
    "monitor_accuracy": live_reads.monitor_accuracy,
}

# Jobs that write their own tables into the folder --out.
WRITERS = {
    "load_topics": ingest.load_topics,
    "store_readings": storage.store_readings,
    "store_published_readings": storage.store_published_readings,
    "restart_monitor": storage.restart_monitor,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="sensorwatch", description="Run a warehouse-monitoring job.")
    parser.add_argument("job", choices=sorted({**JOBS, **WRITERS}))
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--report", help="combined_monitor only: also write the text alert report here")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from spark-submit")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)

    if args.report and args.job != "combined_monitor":
        parser.error("--report goes with combined_monitor only")
    if args.job in WRITERS and not args.out:
        parser.error(f"{args.job} needs --out")

    spark = build_session(args.master)
    if args.job in WRITERS:
        WRITERS[args.job](spark, args.data_dir, args.out)
        return
    result = JOBS[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
        result = spark.read.parquet(args.out)
    if args.report:
        monitor.write_report(result, args.report)
    if not args.out:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
