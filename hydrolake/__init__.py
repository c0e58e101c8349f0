"""hydrolake: river-flow, rainfall and catchment analytics on Apache Spark.

Every job works on all gauging stations at once, keyed by ``station_id``:
ingesting and cleaning daily series, monthly resampling, trend tests,
seasonal decomposition, ARIMA forecasting, extreme-value and anomaly
detection, spatial and distribution summaries, and learned models on
catchment attributes.

Layout:

* ``sources``   - typed readers and writers for the catchment tables.
* ``functions`` - column expressions shared by many jobs (validity masks,
  seasons, day ordinals, labels, captions).
* ``operators`` - reusable DataFrame operators (monthly means, box
  statistics, trend tests, ARIMA, isolation forests, clustering, models).
* ``plans``     - the named jobs: functions of ``(spark, data_dir)`` that
  read the tables and compose operators.
* ``streaming`` - Structured Streaming jobs that keep tables current as
  deliveries arrive.
"""

__version__ = "0.1.0"
