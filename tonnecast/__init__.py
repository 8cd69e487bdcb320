"""tonnecast: keyed time-series forecasting and reporting on Spark.

Turns raw production tickets and a monthly KPI mart into keyed daily and
monthly series, backtests grids of trend-and-seasonality and seasonal ARIMA
models for every series in parallel, refits each series' winner and publishes
long-format reporting tables with actuals, plans, forecasts, bounds and scores.

Subpackages:

- ``sources``: explicit schemas, readers, ingestion with quarantine, and sinks.
- ``functions``: column expressions (day parsing, rounding, SMAPE, labels).
- ``operators``: DataFrame -> DataFrame building blocks, keyed by series.
- ``models``: per-series numerical kernels run inside grouped Spark tasks.
- ``plans``: assembled jobs; each ``*(spark, data_dir)`` runner reads the
  input tables from ``data_dir`` and returns a DataFrame.
- ``streaming``: incremental maintenance of the daily and monthly series.
"""

__version__ = "0.1.0"
