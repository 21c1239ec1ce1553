"""Plain pandas/NumPy re-statements of the cleaning and indicator rules, one asset at a time.

They loop row by row and use no Spark, so they serve as an independent check of
the distributed operators on small tables.
"""

from __future__ import annotations

import datetime as dt
import math
import re

import numpy as np
import pandas as pd

NUM = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
DATE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
TS = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z$")
VALUES = ["open", "high", "low", "close", "volume", "market_cap"]


def num(s, keep_inf=False):
    if s is None:
        return math.nan
    if keep_inf and s == "inf":
        return math.inf
    if keep_inf and s == "-inf":
        return -math.inf
    if not NUM.match(s):
        return math.nan
    v = float(s)
    if not keep_inf and not math.isfinite(v):
        return math.nan
    return v


def date(s):
    if s is None or not DATE.match(s):
        return None
    try:
        return dt.date.fromisoformat(s)
    except ValueError:
        return None


def clean(raw: pd.DataFrame) -> pd.DataFrame:
    """raw: row_id plus the text columns.  Returns the clean panel, as pandas."""
    df = raw.sort_values("row_id")
    out = pd.DataFrame({
        "row_id": df["row_id"].values,
        "crypto_name": [("nan" if s is None else s.strip()) for s in df["crypto_name"]],
        "date": [date(s) for s in df["date"]],
        "timestamp": [s if (s is not None and TS.match(s)) else None for s in df["timestamp"]],
    })
    for c in VALUES:
        vals = [num(s) for s in df[c]]
        if c in ("volume", "market_cap"):
            vals = [v if v > 0 else math.nan for v in vals]
        out[c] = vals
    seen = {}
    for i, (n, d) in enumerate(zip(out["crypto_name"], out["date"])):
        seen.setdefault((n, d), i)
    kept = out.iloc[sorted(seen.values())]
    rows = []
    for name, g in kept.groupby("crypto_name", sort=False):
        g = g.assign(_undated=g["date"].isna()).sort_values(["_undated", "date"], kind="mergesort")
        g = g.reset_index(drop=True)
        pos = np.arange(len(g), dtype=float)
        for c in VALUES:
            v = g[c].to_numpy(dtype=float)
            ok = ~np.isnan(v)
            if ok.any():
                v = np.where(ok, v, np.interp(pos, pos[ok], v[ok]))
            g[c] = v
        rows.append(g[g["date"].notna()])
    panel = pd.concat(rows, ignore_index=True)
    return panel[["crypto_name", "date", "timestamp", *VALUES]]


def _std(x):
    x = x[~np.isnan(x)]
    return float(np.std(x, ddof=1)) if len(x) >= 2 else math.nan


def _mean(x):
    x = x[~np.isnan(x)]
    return float(np.mean(x)) if len(x) else math.nan


def _div(a, b):
    if math.isnan(a) or math.isnan(b) or b == 0:
        return math.nan
    r = a / b
    return r if math.isfinite(r) else math.nan


def features(panel: pd.DataFrame) -> pd.DataFrame:
    out = []
    for name, g in panel.groupby("crypto_name", sort=False):
        g = g.sort_values("date").reset_index(drop=True)
        n = len(g)
        c = g["close"].to_numpy(float)
        h = g["high"].to_numpy(float)
        lo = g["low"].to_numpy(float)
        o = g["open"].to_numpy(float)
        vol = g["volume"].to_numpy(float)
        cap = g["market_cap"].to_numpy(float)
        lc = np.where(np.isnan(c), np.nan, np.log(np.maximum(c, 1e-9)))
        lr = np.full(n, np.nan)
        lr[1:] = lc[1:] - lc[:-1]
        f = {"log_return": lr}
        f["pct_change_close"] = np.array([math.nan] + [_div(c[i], c[i - 1]) - 1 for i in range(1, n)])
        tr = np.full(n, np.nan)
        for i in range(1, n):
            parts = [h[i] - lo[i], abs(h[i] - c[i - 1]), abs(lo[i] - c[i - 1])]
            tr[i] = math.nan if any(math.isnan(p) for p in parts) else max(parts)
        f["true_range"] = tr

        def trail(x, w, fn):
            return np.array([fn(x[max(0, i - w + 1): i + 1]) for i in range(n)])

        f["atr_14"] = trail(tr, 14, _mean)
        for w in (3, 7, 14, 30):
            f[f"close_ma_{w}"] = trail(c, w, _mean)
            f[f"close_std_{w}"] = trail(c, w, _std)
            f[f"volume_ma_{w}"] = trail(vol, w, _mean)
            f[f"return_std_{w}"] = trail(lr, w, _std)
        f["volatility_ratio"] = np.array([_div(a, b + 1e-9) for a, b in zip(f["return_std_7"], f["return_std_30"])])
        for span in (12, 26):
            a = 2.0 / (span + 1)
            e = np.full(n, np.nan)
            for i in range(n):
                e[i] = c[i] if i == 0 else (1 - a) * e[i - 1] + a * c[i]
            f[f"ema_{span}"] = e
        f["macd"] = f["ema_12"] - f["ema_26"]
        rsi = np.full(n, np.nan)
        G = L = None
        for i in range(1, n):
            d = c[i] - c[i - 1]
            gain, loss = max(d, 0.0), max(-d, 0.0)
            if G is None:
                G, L = gain, loss
            else:
                G = (13 / 14) * G + gain / 14
                L = (13 / 14) * L + loss / 14
            if i >= 14:
                rsi[i] = 100 - 100 / (1 + G / (L + 1e-9))
        f["rsi_14"] = rsi
        f["bollinger_bandwidth_20"] = np.array([_div(4 * s, m + 1e-9) for s, m in zip(trail(c, 20, _std), trail(c, 20, _mean))])
        for k in (3, 7):
            f[f"momentum_{k}"] = np.array([math.nan if i < k else _div(c[i], c[i - k]) - 1 for i in range(n)])
        f["volume_zscore_7"] = np.array([_div(v - m, s + 1e-9) for v, m, s in zip(vol, trail(vol, 7, _mean), trail(vol, 7, _std))])
        f["liquidity_ratio"] = np.array([_div(v, a - b + 1e-6) for v, a, b in zip(vol, h, lo)])
        vtm = np.array([_div(v, m + 1e-9) for v, m in zip(vol, cap)])
        f["volume_to_market_cap"] = vtm
        f["liquidity_trend_5"] = trail(vtm, 5, _mean)
        f["price_range"] = h - lo
        f["normalized_range"] = np.array([_div(a - b, x + 1e-9) for a, b, x in zip(h, lo, c)])
        f["body_size"] = c - o
        f["log_market_cap"] = np.where(np.isnan(cap), np.nan, np.log(cap + 1e-9))
        d0 = dt.date(1, 1, 1)
        f["date_ordinal"] = np.array([(d - d0).days + 1 for d in g["date"]])
        f["day_of_week"] = np.array([d.weekday() for d in g["date"]])
        f["week_of_year"] = np.array([d.isocalendar()[1] for d in g["date"]])
        f["month"] = np.array([d.month for d in g["date"]])
        f["year"] = np.array([d.year for d in g["date"]])
        f["days_since_listing"] = np.arange(n)
        fut = np.full(n, np.nan)
        for i in range(n - 7):
            win = lr[i + 1: i + 8]
            if not np.isnan(win).any():
                fut[i] = float(np.std(win, ddof=1))
        f["future_volatility_7d"] = fut
        out.append(pd.concat([g, pd.DataFrame(f)], axis=1))
    return pd.concat(out, ignore_index=True)
