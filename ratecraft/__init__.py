"""ratecraft: Spark-native analytics for motor-insurance pricing and store demand forecasting.

Every job takes and returns Spark DataFrames. The heavy lifting is declared with
the DataFrame API so Catalyst can prune columns, push filters into the parquet
scan and pick join strategies; Python only appears where a model is fitted with
``pyspark.ml`` or a small closed-form statistic is evaluated on an aggregate.

Sub-packages:

* ``sources``   - explicit table schemas, readers, cached tables and sinks.
* ``functions`` - Column-expression builders (bands, calendar, deviances, hashing).
* ``operators`` - reusable DataFrame operators (distributed ranking, exact
  percentiles, encoders, splits, signed-rank tests, gap filling).
* ``plans``     - the jobs: pricing targets and profiles, model scoring,
  cross-validation comparisons, retail panel and features, forecast scoring,
  inventory costs and model training.
* ``streaming`` - incremental validation of forecast files as they arrive.
"""

__version__ = "0.1.0"
