"""quarry: Spark-native cleaning, profiling, time-series and modelling jobs.

The package is organised by layer:

* ``quarry.sources``   - readers with declared schemas for the raw tables.
* ``quarry.functions`` - Column -> Column helpers (parsing, ordered levels, rounding).
* ``quarry.operators`` - DataFrame -> DataFrame operators (missing data, statistics,
  splits, time series, relational helpers).
* ``quarry.models``    - MLlib pipelines and autoregressive estimators.
* ``quarry.plans``     - the analytical jobs, one module per dataset family.
* ``quarry.streaming`` - incremental (Structured Streaming and merge) jobs.
"""

__version__ = "0.1.0"
