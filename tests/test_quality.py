"""Audit of dropped rows, drift of inputs and alert episodes over small tables made up for the tests."""

from datetime import date, datetime

import numpy as np
import pandas as pd
import pyarrow as pa
from volspark.operators.monitor import alert_breaches, alert_episodes, latest_forecast_per_asset

BARS = """open string, high string, low string, close string, volume string, market_cap string, timestamp string,
          crypto_name string, date string, ingest_order long"""
FORECASTS = """forecast_id long, crypto_name string, as_of_date date, predicted_volatility double, market_cap double,
               model_name string, scored_at timestamp"""


def bar(row: int, day: str | None, close: str | None = "1.0", name: str | None = " Alpha") -> tuple:
    return "1", "1", "1", close, "5", None, None, name, day, row


def test_episodes_end_at_lower_or_missing_predictions(spark):
    levels = [0.06, 0.05, None, 0.09, float("nan"), 0.07, 0.04, 0.2]
    rows = [(i, "Alpha", date(2020, 1, 1 + 3 * i), level, 1.0, "m", datetime(2020, 2, 1)) for i, level in enumerate(levels)]
    rows += [(90, "Alpha", date(2020, 1, 4), 0.08, 1.0, "m", datetime(2020, 2, 2)),  # scored again, later
             (91, "Beta", date(2020, 1, 1), 0.3, 1.0, "m", datetime(2020, 2, 1)),
             (92, "Beta", date(2020, 1, 8), 0.01, 1.0, "m", datetime(2020, 2, 1))]
    forecasts = spark.createDataFrame(rows, FORECASTS)
    labels = spark.createDataFrame([("Alpha", date(2020, 1, 1), 0.05), ("Alpha", date(2020, 1, 4), 0.01)],
                                   "crypto_name string, date date, future_volatility_7d double")
    found = alert_episodes(forecasts, labels).orderBy("crypto_name", "start_date").collect()
    assert [(r.crypto_name, r.start_date.day, r.end_date.day, *tuple(r)[3:]) for r in found] == [
        ("Alpha", 1, 4, 2, 0.08, False, 2, 1), ("Alpha", 10, 10, 1, 0.09, False, 0, 0),
        ("Alpha", 16, 16, 1, 0.07, False, 0, 0), ("Alpha", 22, 22, 1, 0.2, True, 0, 0),
        ("Beta", 1, 1, 1, 0.3, False, 0, 0)]
    alerts = alert_breaches(latest_forecast_per_asset(forecasts)).collect()
    assert {r.crypto_name for r in alerts} == {r.crypto_name for r in found if r.ongoing}
