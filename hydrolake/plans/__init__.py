"""Named jobs: functions of ``(spark, data_dir)`` that read the catchment
tables from ``data_dir`` and return one result DataFrame each."""
