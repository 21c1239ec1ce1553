"""Hand-worked edge cases on small rows built here, odd rows included."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from volspark.functions.formatting import compact_currency, fixed_decimals, risk_icon, risk_label
from volspark.functions.parsing import asset_key, parse_date, parse_decimal, parse_utc_timestamp
from volspark.operators import cleaning, indicators, splits
from volspark.sources.raw_bars import normalize_header


def test_currency_text(spark):
    df = spark.createDataFrame([(0.0,), (999.96,), (1500.0,), (2.5e9,), (1e15,), (None,), (float("inf"),), (-5.0,)],
                               "v double")
    got = [r[0] for r in df.select(compact_currency(F.col("v"))).collect()]
    assert got == ["–", "$1,000.0", "$1.5K", "$2.5B", "$1.0P", "–", "–", "–"]


def test_risk_bands_and_decimals(spark):
    df = spark.createDataFrame([(0.0199,), (0.02,), (0.05,), (None,), (0.0125,)], "v double")
    rows = df.select(risk_label(F.col("v")), risk_icon(F.col("v")), fixed_decimals(F.col("v"), 3)).collect()
    assert [r[0] for r in rows] == ["Calm seas", "Keep watch", "High alert", "High alert", "Calm seas"]
    assert [r[2] for r in rows] == ["0.020", "0.020", "0.050", "nan", "0.013"]


def test_parsing(spark):
    # Made-up dirty cell values of a raw price file.
    texts = [("1d",), ("1,234.00",), ("inf",), ("NaN",), ("1.0525893e+11",), ("",), (None,), ("-0.5",), ("n/a",)]
    df = spark.createDataFrame(texts, "s string")
    plain = [r[0] for r in df.select(parse_decimal("s")).collect()]
    kept = [r[0] for r in df.select(parse_decimal("s", keep_infinity=True)).collect()]
    assert plain == [None, None, None, None, 1.0525893e11, None, None, -0.5, None]
    assert kept[2] == math.inf and kept[3] is None
    d = spark.createDataFrame([("2019-02-30",), ("0000-00-00",), ("not available",), ("2021-01-03",), ("",)], "s string")
    assert [r[0] for r in d.select(parse_date("s")).collect()] == [None, None, None, dt.date(2021, 1, 3), None]
    t = spark.createDataFrame([("2016-06-30T23:59:59.999Z",), ("bad",), ("2016-06-30",)], "s string")
    got = [r[0] for r in t.select(F.unix_micros(parse_utc_timestamp("s"))).collect()]
    assert got[1] is None and got[2] is None and got[0] == 1467331199999000
    n = spark.createDataFrame([(" Alpha \t",), (" Beta ",), (None,), ("gamma  coin",)], "s string")
    assert [r[0] for r in n.select(asset_key("s")).collect()] == ["Alpha", "Beta", "nan", "gamma  coin"]


def test_header_rule():
    assert normalize_header(["", " open ", "marketCap"]) == (["", "open", "market_cap"], True)
    assert normalize_header(["Unnamed: 0", "open"])[1] is True
    assert normalize_header(["open", "high"])[1] is False


def _raw(spark, rows):
    return spark.createDataFrame(rows, "ingest_order bigint, open string, high string, low string, close string, "
                                       "volume string, market_cap string, timestamp string, crypto_name string, date string")


def test_clean_sample_file(spark):
    # Invented sample of a dirty price file.
    rows = [
        (0, "10", "11", "9", "10", "100", "1000", "2021-01-01T23:59:59.999Z", " Alpha ", "2021-01-01"),
        (1, "99", "99", "99", "99", "999", "9999", "2021-01-01T23:59:59.999Z", "Alpha", "2021-01-01"),
        (2, "13", "15", "12", "14", "300", "1400", "2021-01-09T23:59:59.999Z", "Alpha", "2021-01-09"),
        (3, "10", "inf", "10", "oops", "0", "-1", "2021-01-02T23:59:59.999Z", "Alpha", "2021-01-02"),
        (4, "5", "6", "4", "5", "50", "500", "bad", "Beta", "bad"),
    ]
    out = cleaning.clean_bars(_raw(spark, rows)).orderBy("date").collect()
    assert [(r["crypto_name"], str(r["date"])) for r in out] == [
        ("Alpha", "2021-01-01"), ("Alpha", "2021-01-02"), ("Alpha", "2021-01-09")]
    mid = out[1]
    assert (mid["high"], mid["close"], mid["volume"], mid["market_cap"]) == (13.0, 12.0, 200.0, 1200.0)


def test_undated_row_anchors_fill(spark):
    rows = [(0, "1", "1", "1", "10", "1", "1", None, "A", "2021-01-01"),
            (1, "1", "1", "1", None, "1", "1", None, "A", "2021-01-02"),
            (2, "1", "1", "1", "30", "1", "1", None, "A", None)]
    out = cleaning.clean_bars(_raw(spark, rows)).orderBy("date").collect()
    assert [r["close"] for r in out] == [10.0, 20.0]


def test_label_and_rsi(spark):
    closes = [1.0 if i % 2 == 0 else math.e for i in range(8)]
    panel = spark.createDataFrame(
        [("A", dt.date(2021, 1, 1 + i), None, c, c, c, c, 1.0, 1.0) for i, c in enumerate(closes)],
        "crypto_name string, date date, timestamp timestamp, open double, high double, low double, close double, "
        "volume double, market_cap double")
    feats = indicators.asset_features(panel).orderBy("date").collect()
    labels = [r["future_volatility_7d"] for r in feats]
    assert labels[0] == pytest.approx(1.069045, abs=1e-6) and all(v is None for v in labels[1:])
    flat = spark.createDataFrame(
        [("B", dt.date(2021, 1, 1 + i), None, 5.0, 5.0, 5.0, 5.0, 1.0, 1.0) for i in range(15)], panel.schema)
    rsi = [r["rsi_14"] for r in indicators.asset_features(flat).orderBy("date").collect()]
    assert rsi[:14] == [None] * 14 and rsi[14] == 0.0


def test_quantile_and_folds(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4)], "future_volatility_7d double")
    assert splits.exact_quantile(df, "future_volatility_7d", 0.8) == pytest.approx(3.4)
    labeled = splits.quantile_label(df, 0.8).orderBy("future_volatility_7d").collect()
    assert [r["high_volatility"] for r in labeled] == [0, 0, 0, 1]
    with pytest.raises(ValueError):
        splits.validate_quantile(0.5)
    assert splits.train_rows(72560) == 58048
    starts = [b[2] for b in splits.fold_bounds(58048)]
    assert starts == [9678, 19352, 29026, 38700, 48374]
