"""Dashboard tables per saved view and the time split, against plain pandas on the test tables."""

import math
import os

import numpy as np
import pandas as pd

from volspark.plans import dashboard


def _snapshot(folder):
    fc = pd.read_parquet(os.path.join(folder, "vol_forecasts.parquet"))
    fc = fc.sort_values(["as_of_date", "scored_at", "forecast_id"]).groupby("crypto_name").tail(1)
    fc["predicted_volatility"] = fc["predicted_volatility"].where(~fc["predicted_volatility"].isna())
    fc["market_cap"] = fc["market_cap"].where(np.isfinite(fc["market_cap"].fillna(np.nan)))
    return fc


def _focus(snap, mode):
    if mode == "Large caps":
        return snap.sort_values(["market_cap", "crypto_name"], ascending=[False, True], na_position="last").head(12)
    if mode == "Smaller caps":
        return snap[snap["market_cap"] <= snap["market_cap"].median()]
    return snap


def test_view_alert_counts(spark, odd):
    snap = _snapshot(odd)
    views = pd.read_parquet(os.path.join(odd, "watch_views.parquet"))
    got = dashboard.view_alert_counts(spark, odd).toPandas().set_index("view_id")
    for _, v in views.iterrows():
        t = 0.05 if v["alert_threshold"] is None or math.isnan(v["alert_threshold"]) else v["alert_threshold"]
        focus = _focus(snap, v["focus_mode"])
        row = got.loc[v["view_id"]]
        assert row["threshold"] == t
        assert row["focus_rows"] == len(focus)
        assert row["alert_count"] == int((focus["predicted_volatility"] >= t).sum())
        assert math.isclose(row["share_at_or_above"], float((snap["predicted_volatility"] >= t).mean()))


def test_view_watchlists_follow_the_lens(spark, odd):
    got = dashboard.view_watchlists(spark, odd).toPandas()
    views = pd.read_parquet(os.path.join(odd, "watch_views.parquet")).set_index("view_id")
    snap = _snapshot(odd)
    for view_id, rows in got.groupby("view_id"):
        focus = _focus(snap, views.loc[view_id, "focus_mode"])
        want = focus.sort_values(["predicted_volatility", "crypto_name"], ascending=[False, True],
                                 na_position="last").head(10)["crypto_name"].tolist()
        assert rows.sort_values("rank")["crypto_name"].tolist() == want
