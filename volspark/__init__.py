"""volspark: volatility forecasting over daily crypto price bars, as Spark DataFrame jobs.

The library turns a raw, dirty daily price file into a clean per-asset panel, derives
technical indicators and a forward-volatility label into a Parquet feature store,
profiles the raw data, trains and tunes boosted-tree models with time-ordered
validation, and turns stored forecasts into dashboard tables (snapshot, watchlists,
alerts and drill-downs).  Every operator is a function from DataFrame to DataFrame.
"""

__version__ = "0.1.0"
