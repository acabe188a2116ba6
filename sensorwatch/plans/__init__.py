"""Jobs over stored message tables: functions of ``(spark, data_dir)``."""
