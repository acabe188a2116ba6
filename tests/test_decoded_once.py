"""Jobs that go over their readings several times decode the messages once."""

from __future__ import annotations

import pytest

from sensorwatch.plans import health, live_reads, notifications, usual


@pytest.mark.parametrize("job", [health.sensor_silences, live_reads.monitor_accuracy, live_reads.watermark_drops, notifications.alert_notifications, usual.suspect_readings])
def test_later_steps_read_what_was_decoded(spark, sf0001, job):
    assert "from_json" not in job(spark, sf0001)._jdf.queryExecution().toString()
