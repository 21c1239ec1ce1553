"""Reference SQL (DuckDB dialect) for queries whose result plain SQL states exactly.

Each statement reads the input tables as views named after them (price_bars,
vol_forecasts, watch_views) and returns the same columns as the Spark query of
the same name; tests compare the two on the test tables.
"""

# Edge white space of asset names, parsing patterns and their SQL helpers.
_WS = r"[\pZ\t\n\x0B\f\r\x{85}\x{1C}-\x{1F}]"
_STRIP = "regexp_replace(regexp_replace(@C, '^" + _WS + "+', ''), '" + _WS + "+$', '')"
_NUM = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_DATE = "CASE WHEN regexp_full_match(@C, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(@C AS DATE) END"


def _strip(c: str) -> str:
    return _STRIP.replace("@C", c)


def _date(c: str) -> str:
    return _DATE.replace("@C", c)


def _num_keep_inf(c: str) -> str:
    return (f"CASE WHEN {c} = 'inf' THEN 'inf'::DOUBLE WHEN {c} = '-inf' THEN '-inf'::DOUBLE "
            f"WHEN regexp_full_match({c}, '{_NUM}') THEN TRY_CAST({c} AS DOUBLE) END")


NORMALIZE_ASSET_NAMES_SQL = f"""
SELECT raw_name, coalesce({_strip('raw_name')}, 'nan') AS crypto_name, rows
FROM (SELECT crypto_name AS raw_name, count(*) AS rows FROM price_bars GROUP BY crypto_name)
"""

FIRST_BAR_PER_DAY_SQL = f"""
SELECT crypto_name, date, min(row_id) AS first_row, count(*) AS copies
FROM (SELECT row_id, coalesce({_strip('crypto_name')}, 'nan') AS crypto_name, {_date('date')} AS date
      FROM price_bars)
GROUP BY crypto_name, date
"""

DATASET_SUMMARY_SQL = f"""
SELECT count(*) AS rows, count(DISTINCT coalesce(crypto_name, 'nan')) AS assets,
       min(d) AS start_date, max(d) AS end_date
FROM (SELECT crypto_name, {_date('date')} AS d FROM price_bars)
"""

_MISSING_COLUMNS = ["open", "high", "low", "close", "volume", "market_cap", "timestamp", "crypto_name", "date"]


def _missing_expr(c: str) -> str:
    if c == "crypto_name":
        return "0"
    if c == "date":
        return f"CASE WHEN {_date('date')} IS NULL THEN 1 ELSE 0 END"
    if c == "timestamp":
        return ("CASE WHEN regexp_full_match(timestamp, "
                "'[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?Z') "
                "AND TRY_CAST(timestamp AS TIMESTAMPTZ) IS NOT NULL THEN 0 ELSE 1 END")
    return f"CASE WHEN {_num_keep_inf(c)} IS NULL THEN 1 ELSE 0 END"


MISSING_PROFILE_SQL = (
    "SELECT row_number() OVER (ORDER BY missing_pct DESC, column_name) AS rank, column_name, missing_pct FROM ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, round_even(100.0 * sum({_missing_expr(c)}) / count(*), 2) AS missing_pct "
        f"FROM price_bars" for c in _MISSING_COLUMNS)
    + ") ORDER BY missing_pct DESC, column_name LIMIT 5"
)

LATEST_MARKET_CAP_SQL = f"""
WITH t AS (
  SELECT coalesce(crypto_name, 'nan') AS crypto_name, {_date('date')} AS d, row_id,
         {_num_keep_inf('market_cap')} AS cap
  FROM price_bars)
SELECT n.crypto_name, l.cap AS market_cap
FROM (SELECT DISTINCT crypto_name FROM t) n
LEFT JOIN (
  SELECT crypto_name, cap FROM (
    SELECT crypto_name, cap, row_number() OVER (
      PARTITION BY crypto_name ORDER BY d IS NULL DESC, d DESC, row_id DESC) AS rn
    FROM t WHERE cap IS NOT NULL) WHERE rn = 1) l
ON n.crypto_name = l.crypto_name
"""

LATEST_FORECAST_PER_ASSET_SQL = """
SELECT crypto_name, as_of_date, forecast_id,
       CASE WHEN isnan(predicted_volatility) THEN NULL ELSE predicted_volatility END AS predicted_volatility,
       CASE WHEN isfinite(market_cap) THEN market_cap END AS market_cap
FROM (SELECT *, row_number() OVER (PARTITION BY crypto_name
                                   ORDER BY as_of_date DESC, scored_at DESC, forecast_id DESC) AS rn
      FROM vol_forecasts)
WHERE rn = 1
"""

_SNAPSHOT = f"({LATEST_FORECAST_PER_ASSET_SQL})"

RISK_BANDS_SQL = f"""
SELECT crypto_name, predicted_volatility,
       CASE WHEN predicted_volatility < 0.02 THEN 'Calm seas' WHEN predicted_volatility < 0.05 THEN 'Keep watch'
            ELSE 'High alert' END AS risk_label,
       CASE WHEN predicted_volatility < 0.02 THEN '\U0001F7E2' WHEN predicted_volatility < 0.05 THEN '\U0001F7E1'
            ELSE '\U0001F534' END AS risk_icon
FROM {_SNAPSHOT}
"""

MARKET_SNAPSHOT_SQL = f"""
SELECT count(DISTINCT crypto_name) AS assets, avg(predicted_volatility) AS mean_prediction,
       max(predicted_volatility) AS max_prediction, median(predicted_volatility) AS median_prediction,
       CASE WHEN median(predicted_volatility) < 0.02 THEN 'Calm seas'
            WHEN median(predicted_volatility) < 0.05 THEN 'Keep watch' ELSE 'High alert' END AS typical_risk,
       count(*) FILTER (WHERE predicted_volatility >= 0.05) / count(*) AS share_at_or_above
FROM {_SNAPSHOT}
"""

LARGE_CAPS_FOCUS_SQL = f"""
SELECT crypto_name, market_cap, predicted_volatility FROM {_SNAPSHOT}
ORDER BY market_cap DESC NULLS LAST, crypto_name LIMIT 12
"""

SMALLER_CAPS_FOCUS_SQL = f"""
SELECT crypto_name, market_cap, predicted_volatility FROM {_SNAPSHOT}
WHERE market_cap <= (SELECT median(market_cap) FROM {_SNAPSHOT})
"""

ALERT_BREACHES_SQL = f"""
SELECT crypto_name, predicted_volatility FROM {_SNAPSHOT} WHERE predicted_volatility >= 0.05
"""

_TS_PATTERN = "'[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?Z'"


def _ts(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, {_TS_PATTERN}) THEN TRY_CAST({c} AS TIMESTAMPTZ) END"


def _num(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '{_NUM}') AND isfinite(TRY_CAST({c} AS DOUBLE)) "
            f"THEN TRY_CAST({c} AS DOUBLE) END")


_VALUES = ["open", "high", "low", "close", "volume", "market_cap"]

TYPED_RAW_BARS_SQL = (
    "SELECT row_id AS ingest_order, coalesce(crypto_name, 'nan') AS crypto_name, "
    f"{_date('date')} AS date, {_ts('timestamp')} AS timestamp, "
    + ", ".join(f"{_num_keep_inf(c)} AS {c}" for c in _VALUES)
    + " FROM price_bars"
)

COERCE_BAR_VALUES_SQL = (
    f"SELECT row_id, coalesce({_strip('crypto_name')}, 'nan') AS crypto_name, "
    f"{_date('date')} AS date, {_ts('timestamp')} AS timestamp, "
    + ", ".join(f"{_num(c)} AS {c}" for c in ["open", "high", "low", "close"])
    + ", "
    + ", ".join(f"CASE WHEN {_num(c)} > 0 THEN {_num(c)} END AS {c}" for c in ["volume", "market_cap"])
    + " FROM price_bars"
)


def _currency(v: str) -> str:
    steps = [v + " / 1000.0" * k for k in range(5)]
    whens = " ".join(f"WHEN abs({steps[k]}) < 1000.0 THEN '$' || format('{{:,.1f}}', {steps[k]}) || '{suffix}'"
                     for k, suffix in enumerate(["", "K", "M", "B", "T"]))
    return (f"CASE WHEN {v} IS NULL OR NOT isfinite({v}) OR {v} <= 0 THEN '\u2013' {whens} "
            f"ELSE '$' || format('{{:,.1f}}', {v} / 1000.0 / 1000.0 / 1000.0 / 1000.0 / 1000.0) || 'P' END")


COMPACT_MARKET_CAP_SQL = f"""
SELECT crypto_name, market_cap, {_currency('market_cap')} AS market_cap_text FROM {_SNAPSHOT}
"""


def _band(v: str) -> str:
    return (f"CASE WHEN {v} < 0.02 THEN '\U0001F7E2 Calm seas' WHEN {v} < 0.05 THEN '\U0001F7E1 Keep watch' "
            f"ELSE '\U0001F534 High alert' END")


WATCHLIST_SQL = f"""
SELECT row_number() OVER (ORDER BY predicted_volatility DESC NULLS LAST, crypto_name) AS rank, crypto_name,
       {_band('predicted_volatility')} AS risk_level,
       CASE WHEN predicted_volatility IS NULL THEN 'nan' ELSE format('{{:.3f}}', predicted_volatility) END
         AS predicted_text,
       {_currency('market_cap')} AS market_cap_text
FROM {_SNAPSHOT}
ORDER BY predicted_volatility DESC NULLS LAST, crypto_name LIMIT 10
"""

_LENSES = f"""
snap AS {_SNAPSHOT},
v AS (SELECT view_id, coalesce(alert_threshold, 0.05) AS threshold,
             CASE WHEN focus_mode = 'Large caps' THEN 'L' WHEN focus_mode = 'Smaller caps' THEN 'S' ELSE 'A' END
               AS lens
      FROM watch_views),
large AS (SELECT * FROM snap ORDER BY market_cap DESC NULLS LAST, crypto_name LIMIT 12),
small AS (SELECT * FROM snap WHERE market_cap <= (SELECT median(market_cap) FROM snap)),
focus AS (SELECT 'L' AS lens, * FROM large UNION ALL SELECT 'S', * FROM small UNION ALL SELECT 'A', * FROM snap)
"""

VIEW_ALERT_COUNTS_SQL = f"""
WITH {_LENSES}
SELECT v.view_id, v.threshold,
       (SELECT count(*) FROM focus f WHERE f.lens = v.lens) AS focus_rows,
       (SELECT count(*) FROM focus f WHERE f.lens = v.lens AND f.predicted_volatility >= v.threshold) AS alert_count,
       (SELECT count(*) FILTER (WHERE s.predicted_volatility >= v.threshold) / count(*) FROM snap s)
         AS share_at_or_above
FROM v
"""

VIEW_WATCHLISTS_SQL = f"""
WITH {_LENSES},
ranked AS (
  SELECT lens, crypto_name, predicted_volatility, market_cap,
         row_number() OVER (PARTITION BY lens ORDER BY predicted_volatility DESC NULLS LAST, crypto_name) AS rank
  FROM focus)
SELECT v.view_id, r.rank, r.crypto_name, {_band('r.predicted_volatility')} AS risk_level,
       CASE WHEN r.predicted_volatility IS NULL THEN 'nan' ELSE format('{{:.3f}}', r.predicted_volatility) END
         AS predicted_text,
       {_currency('r.market_cap')} AS market_cap_text
FROM v JOIN ranked r ON r.lens = v.lens AND r.rank <= 10
"""

def _div(a: str, b: str) -> str:
    """a / b, NULL for a zero or NULL divisor and for a non-finite result."""
    q = f"(CASE WHEN ({b}) = 0 THEN NULL ELSE ({a}) / ({b}) END)"
    return f"(CASE WHEN isfinite({q}) THEN {q} END)"


def _fill(c: str) -> str:
    v0, p0, v1, p1 = (f"{c}_{x}" for x in ("v0", "p0", "v1", "p1"))
    return (f"CASE WHEN {c} IS NOT NULL THEN {c} WHEN {p0} IS NULL THEN {v1} WHEN {p1} IS NULL THEN {v0} "
            f"ELSE {v0} + (({v1} - {v0}) / ({p1} - {p0})) * (pos - {p0}) END")


def _fill_frames(c: str) -> str:
    return (f"last_value({c} IGNORE NULLS) OVER asc_run AS {c}_v0, "
            f"last_value(CASE WHEN {c} IS NOT NULL THEN pos END IGNORE NULLS) OVER asc_run AS {c}_p0, "
            f"last_value({c} IGNORE NULLS) OVER desc_run AS {c}_v1, "
            f"last_value(CASE WHEN {c} IS NOT NULL THEN pos END IGNORE NULLS) OVER desc_run AS {c}_p1")


_INTERPOLATED = f"""
coerced AS ({COERCE_BAR_VALUES_SQL}),
kept AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY crypto_name, date ORDER BY row_id) AS rn
                        FROM coerced) WHERE rn = 1),
positioned AS (SELECT *, row_number() OVER (PARTITION BY crypto_name ORDER BY date ASC NULLS LAST) AS pos FROM kept),
framed AS (SELECT *, {", ".join(_fill_frames(c) for c in _VALUES)} FROM positioned
           WINDOW asc_run AS (PARTITION BY crypto_name ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                  desc_run AS (PARTITION BY crypto_name ORDER BY pos DESC
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
filled AS (SELECT crypto_name, date, timestamp, {", ".join(f"{_fill(c)} AS {c}" for c in _VALUES)} FROM framed)
"""

INTERPOLATE_BAR_GAPS_SQL = f"WITH {_INTERPOLATED} SELECT crypto_name, date, {', '.join(_VALUES)} FROM filled"

CLEAN_BARS_SQL = (f"WITH {_INTERPOLATED} SELECT crypto_name, date, timestamp, {', '.join(_VALUES)} "
                  "FROM filled WHERE date IS NOT NULL")


def _trail(n: int) -> str:
    return f"(PARTITION BY crypto_name ORDER BY date ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"


_ORDERED = "(PARTITION BY crypto_name ORDER BY date)"
_LOG_CLOSE = "(CASE WHEN close IS NOT NULL THEN ln(greatest(close, 1e-9)) END)"


def _rel(k: int) -> str:
    q = _div("close", f"lag(close, {k}) OVER {_ORDERED}")
    return f"(CASE WHEN isfinite({q} - 1) THEN {q} - 1 END)"


_STAGE1 = ", ".join([
    f"{_LOG_CLOSE} - lag({_LOG_CLOSE}) OVER {_ORDERED} AS log_return",
    f"{_rel(1)} AS pct_change_close",
    "CASE WHEN lag(close) OVER {o} IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL "
    "THEN greatest(high - low, abs(high - lag(close) OVER {o}), abs(low - lag(close) OVER {o})) END AS true_range"
    .format(o=_ORDERED),
    *[f"avg(close) OVER {_trail(n)} AS close_ma_{n}, stddev_samp(close) OVER {_trail(n)} AS close_std_{n}, "
      f"avg(volume) OVER {_trail(n)} AS volume_ma_{n}" for n in (3, 7, 14, 30)],
    f"{_div('4 * stddev_samp(close) OVER ' + _trail(20), 'avg(close) OVER ' + _trail(20) + ' + 1e-9')}"
    " AS bollinger_bandwidth_20",
    f"{_rel(3)} AS momentum_3", f"{_rel(7)} AS momentum_7",
    f"{_div('volume - avg(volume) OVER ' + _trail(7), 'stddev_samp(volume) OVER ' + _trail(7) + ' + 1e-9')}"
    " AS volume_zscore_7",
    f"{_div('volume', 'high - low + 1e-6')} AS liquidity_ratio",
    f"{_div('volume', 'market_cap + 1e-9')} AS volume_to_market_cap",
    "high - low AS price_range",
    f"{_div('high - low', 'close + 1e-9')} AS normalized_range",
    "close - open AS body_size",
    "CASE WHEN market_cap IS NOT NULL THEN ln(market_cap + 1e-9) END AS log_market_cap",
    "CAST(date - DATE '0001-01-01' + 1 AS BIGINT) AS date_ordinal",
    "CAST(isodow(date) - 1 AS BIGINT) AS day_of_week",
    "CAST(week(date) AS BIGINT) AS week_of_year",
    "CAST(month(date) AS BIGINT) AS month",
    "CAST(year(date) AS BIGINT) AS year",
    f"CAST(row_number() OVER {_ORDERED} - 1 AS BIGINT) AS days_since_listing",
])

_FUTURE = "(PARTITION BY crypto_name ORDER BY date ROWS BETWEEN 1 FOLLOWING AND 7 FOLLOWING)"
_STAGE2 = ", ".join([
    *[f"stddev_samp(log_return) OVER {_trail(n)} AS return_std_{n}" for n in (3, 7, 14, 30)],
    f"avg(true_range) OVER {_trail(14)} AS atr_14",
    f"avg(volume_to_market_cap) OVER {_trail(5)} AS liquidity_trend_5",
    f"CASE WHEN count(log_return) OVER {_FUTURE} = 7 THEN stddev_samp(log_return) OVER {_FUTURE} END"
    " AS future_volatility_7d",
])

_FEATURES = f"""
WITH {_INTERPOLATED},
clean AS (SELECT crypto_name, date, timestamp, {', '.join(_VALUES)} FROM filled WHERE date IS NOT NULL),
s1 AS (SELECT *, {_STAGE1} FROM clean),
s2 AS (SELECT *, {_STAGE2} FROM s1),
feat AS (SELECT *, {_div('return_std_7', 'return_std_30 + 1e-9')} AS volatility_ratio FROM s2)
"""


def _feature_sql(columns: list[str]) -> str:
    return f"{_FEATURES} SELECT crypto_name, date, {', '.join(columns)} FROM feat"


LOG_RETURNS_SQL = _feature_sql(["log_return", "pct_change_close"])
TRUE_RANGE_ATR_SQL = _feature_sql(["true_range", "atr_14"])
ROLLING_PRICE_STATS_SQL = _feature_sql([f"close_ma_{n}" for n in (3, 7, 14, 30)] + [f"close_std_{n}" for n in (3, 7, 14, 30)]
                                       + [f"volume_ma_{n}" for n in (3, 7, 14, 30)])
REALIZED_VOLATILITY_SQL = _feature_sql([f"return_std_{n}" for n in (3, 7, 14, 30)] + ["volatility_ratio"])
BOLLINGER_BANDWIDTH_SQL = _feature_sql(["bollinger_bandwidth_20"])
MOMENTUM_SQL = _feature_sql(["momentum_3", "momentum_7"])
VOLUME_ZSCORE_SQL = _feature_sql(["volume_zscore_7"])
LIQUIDITY_FEATURES_SQL = _feature_sql(["liquidity_ratio", "volume_to_market_cap", "liquidity_trend_5"])
RANGE_FEATURES_SQL = _feature_sql(["price_range", "normalized_range", "body_size", "log_market_cap"])
CALENDAR_FEATURES_SQL = _feature_sql(["date_ordinal", "day_of_week", "week_of_year", "month", "year",
                                      "days_since_listing"])
FORWARD_VOLATILITY_LABEL_SQL = _feature_sql(["future_volatility_7d"])
ASSET_LIST_SQL = f"{_FEATURES} SELECT DISTINCT crypto_name FROM feat WHERE future_volatility_7d IS NOT NULL"

_RUN = "(PARTITION BY crypto_name ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"


def _ema(span: int) -> str:
    a = f"(2.0 / {span + 1})"
    return f"list_reduce(list(close) OVER {_RUN}, lambda acc, x: (1 - {a}) * acc + {a} * x)"


def _smoothed(col: str) -> str:
    return (f"list_reduce(list({col}) FILTER (WHERE {col} IS NOT NULL) OVER {_RUN}, "
            f"lambda acc, x: (1 - 1.0 / 14) * acc + (1.0 / 14) * x)")


_SMOOTH = f"""
deltas AS (SELECT *, close - lag(close) OVER {_ORDERED} AS _delta FROM feat),
moves AS (SELECT *, CASE WHEN _delta IS NULL THEN NULL WHEN _delta > 0 THEN _delta ELSE 0.0 END AS _gain,
                    CASE WHEN _delta IS NULL THEN NULL WHEN _delta < 0 THEN -_delta ELSE 0.0 END AS _loss FROM deltas),
smooth AS (SELECT *, {_ema(12)} AS ema_12, {_ema(26)} AS ema_26, count(_gain) OVER {_RUN} AS _changes,
                  {_smoothed('_gain')} AS _g, {_smoothed('_loss')} AS _l FROM moves),
full_features AS (SELECT *, ema_12 - ema_26 AS macd,
                         CASE WHEN _changes >= 14 THEN 100 - 100 / (1 + _g / (_l + 1e-9)) END AS rsi_14 FROM smooth),
store AS (SELECT * FROM full_features WHERE future_volatility_7d IS NOT NULL)
"""

_STORE = _FEATURES.rstrip() + "," + _SMOOTH

EMA_MACD_SQL = f"{_STORE} SELECT crypto_name, date, ema_12, ema_26, macd FROM full_features"
RSI_14_SQL = f"{_STORE} SELECT crypto_name, date, rsi_14 FROM full_features"

_TRAIN_CUT = "(SELECT CAST(floor(count(*) * CAST(0.8 AS DOUBLE)) AS BIGINT) FROM store)"
_POSITIONED = f"""
in_time_order AS (SELECT *, row_number() OVER (ORDER BY date, crypto_name) - 1 AS position FROM store),
train AS (SELECT * FROM in_time_order WHERE position < {_TRAIN_CUT})
"""

CHRONOLOGICAL_SPLIT_SQL = (f"{_STORE}, {_POSITIONED} SELECT crypto_name, date, position, "
                           f"CASE WHEN position < {_TRAIN_CUT} THEN 'train' ELSE 'test' END AS split FROM in_time_order")

TIME_SERIES_FOLDS_SQL = f"""{_STORE}, c AS (SELECT {_TRAIN_CUT} AS m)
SELECT CAST(i AS BIGINT) AS fold, m - (5 - i) * (m // 6) AS train_end, m - (5 - i) * (m // 6) AS valid_start,
       m - (4 - i) * (m // 6) AS valid_end
FROM c, range(5) AS t(i)
"""

_LABEL_THRESHOLD = "(SELECT quantile_cont(future_volatility_7d, 0.8) FROM store)"

QUANTILE_LABEL_SQL = f"""{_STORE}
SELECT crypto_name, date, future_volatility_7d, {_LABEL_THRESHOLD} AS label_threshold,
       CAST(CASE WHEN future_volatility_7d >= {_LABEL_THRESHOLD} THEN 1 ELSE 0 END AS BIGINT) AS high_volatility
FROM store
"""

# Numeric model inputs of the store, in store column order.
NUMERIC_INPUTS = [
    "open", "high", "low", "close", "volume", "market_cap",
    "log_return", "pct_change_close", "true_range", "atr_14",
    "close_ma_3", "close_ma_7", "close_ma_14", "close_ma_30",
    "close_std_3", "close_std_7", "close_std_14", "close_std_30",
    "volume_ma_3", "volume_ma_7", "volume_ma_14", "volume_ma_30",
    "return_std_3", "return_std_7", "return_std_14", "return_std_30", "volatility_ratio",
    "ema_12", "ema_26", "macd", "rsi_14", "bollinger_bandwidth_20",
    "momentum_3", "momentum_7", "volume_zscore_7",
    "liquidity_ratio", "volume_to_market_cap", "liquidity_trend_5",
    "price_range", "normalized_range", "body_size", "log_market_cap",
    "date_ordinal", "day_of_week", "week_of_year", "month", "year", "days_since_listing",
]

MODEL_FEATURE_LIST_SQL = ("SELECT * FROM (VALUES "
                          + ", ".join(f"('{c}', 'numeric')" for c in NUMERIC_INPUTS)
                          + ", ('crypto_name', 'categorical')) AS t(feature, kind)")

STANDARD_SCALE_SQL = f"{_STORE}, {_POSITIONED} " + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, avg({c}) AS mean, stddev_pop({c}) AS std, "
    f"CASE WHEN stddev_pop({c}) IS NULL OR stddev_pop({c}) = 0 THEN 1.0 ELSE stddev_pop({c}) END AS scale FROM train"
    for c in NUMERIC_INPUTS)

ONE_HOT_ASSET_SQL = f"""{_STORE}, {_POSITIONED},
cats AS (SELECT crypto_name, CAST(row_number() OVER (ORDER BY crypto_name) - 1 AS BIGINT) AS slot
         FROM (SELECT DISTINCT crypto_name FROM train))
SELECT a.crypto_name, c.slot FROM (SELECT DISTINCT crypto_name FROM store) a LEFT JOIN cats c USING (crypto_name)
"""

_PAIRS = f"""
preds AS (SELECT crypto_name, as_of_date AS date, model_name,
                 CASE WHEN isnan(predicted_volatility) THEN NULL ELSE predicted_volatility END AS pv
          FROM (SELECT *, row_number() OVER (PARTITION BY crypto_name, as_of_date
                                             ORDER BY scored_at DESC, forecast_id DESC) AS rn FROM vol_forecasts)
          WHERE rn = 1),
pairs AS (SELECT p.model_name, p.pv, s.future_volatility_7d AS y,
                 CASE WHEN s.future_volatility_7d >= {_LABEL_THRESHOLD} THEN 1 ELSE 0 END AS actual,
                 CASE WHEN p.pv >= {_LABEL_THRESHOLD} THEN 1 ELSE 0 END AS predicted
          FROM preds p JOIN store s USING (crypto_name, date) WHERE p.pv IS NOT NULL),
cells AS (SELECT count(*) FILTER (WHERE actual = 0 AND predicted = 0) AS tn,
                 count(*) FILTER (WHERE actual = 0 AND predicted = 1) AS fp,
                 count(*) FILTER (WHERE actual = 1 AND predicted = 0) AS fn,
                 count(*) FILTER (WHERE actual = 1 AND predicted = 1) AS tp FROM pairs)
"""

FORECAST_ERROR_METRICS_SQL = f"""{_STORE}, {_PAIRS}
SELECT model_name, count(*) AS pairs, sqrt(avg((pv - y) * (pv - y))) AS rmse, avg(abs(pv - y)) AS mae,
       CASE WHEN var_pop(y) * count(*) > 0 THEN 1 - sum((pv - y) * (pv - y)) / (var_pop(y) * count(*)) END AS r2
FROM pairs GROUP BY model_name
"""


def _ratio(num: str, den: str) -> str:
    return f"CASE WHEN ({den}) > 0 THEN CAST({num} AS DOUBLE) / ({den}) ELSE 0.0 END"


ALERT_CLASSIFICATION_METRICS_SQL = f"""{_STORE}, {_PAIRS}
SELECT tn + fp + fn + tp AS n, {_ratio('tp + tn', 'tn + fp + fn + tp')} AS accuracy,
       CASE WHEN (tn + fp > 0) AND (tp + fn > 0) THEN ({_ratio('tn', 'tn + fp')} + {_ratio('tp', 'tp + fn')}) / 2
            WHEN tn + fp > 0 THEN {_ratio('tn', 'tn + fp')} WHEN tp + fn > 0 THEN {_ratio('tp', 'tp + fn')}
            ELSE 0.0 END AS balanced_accuracy,
       {_ratio('tp', 'tp + fp')} AS precision, {_ratio('tp', 'tp + fn')} AS recall,
       {_ratio('2 * tp', '2 * tp + fp + fn')} AS f1
FROM cells
"""

ALERT_CONFUSION_MATRIX_SQL = f"""{_STORE}, {_PAIRS}
SELECT CAST(a AS BIGINT) AS actual, CAST(p AS BIGINT) AS predicted,
       CASE WHEN a = 0 AND p = 0 THEN tn WHEN a = 0 THEN fp WHEN p = 0 THEN fn ELSE tp END AS n
FROM cells, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS t(a, p)
"""

MAJORITY_BASELINE_SQL = f"""{_STORE}, {_PAIRS}
SELECT count(*) AS n, avg(CAST(actual AS DOUBLE)) AS positive_rate,
       CASE WHEN count(*) > 0 THEN greatest(avg(CAST(actual AS DOUBLE)), 1 - avg(CAST(actual AS DOUBLE))) END
         AS baseline_accuracy
FROM pairs
"""

STORE_COLUMN_LIST = ", ".join(["crypto_name", "date", "timestamp", *NUMERIC_INPUTS[:6], *NUMERIC_INPUTS[6:],
                               "future_volatility_7d"])

LOAD_RAW_BARS_SQL = ("SELECT open, high, low, close, volume, market_cap, timestamp, crypto_name, date, "
                     "row_id AS ingest_order FROM price_bars")
ASSET_FEATURES_SQL = f"{_STORE} SELECT {STORE_COLUMN_LIST} FROM full_features"
FEATURE_STORE_SQL = f"{_STORE} SELECT {STORE_COLUMN_LIST} FROM store"

_HISTORY = f"""
latest_rows AS (SELECT crypto_name, date, close, future_volatility_7d,
                       row_number() OVER (PARTITION BY crypto_name ORDER BY date DESC) AS age FROM store),
preds AS (SELECT crypto_name, as_of_date AS date,
                 CASE WHEN isnan(predicted_volatility) THEN NULL ELSE predicted_volatility END AS predicted_volatility
          FROM (SELECT *, row_number() OVER (PARTITION BY crypto_name, as_of_date
                                             ORDER BY scored_at DESC, forecast_id DESC) AS rn FROM vol_forecasts)
          WHERE rn = 1),
history AS (SELECT l.crypto_name, l.date, l.close, p.predicted_volatility, l.future_volatility_7d, l.age
            FROM latest_rows l LEFT JOIN preds p USING (crypto_name, date))
"""

ASSET_HISTORY_SQL = f"""{_STORE}, {_HISTORY}
SELECT crypto_name, date, close, predicted_volatility, future_volatility_7d FROM history
WHERE crypto_name = 'Quorvex' AND age <= 180
"""

PREDICTED_VS_REALIZED_SQL = f"""{_STORE}, {_HISTORY}
SELECT date, 'predicted_volatility' AS series, predicted_volatility AS volatility FROM history
WHERE crypto_name = 'Quorvex' AND age <= 180
UNION ALL
SELECT date, 'future_volatility_7d', future_volatility_7d FROM history WHERE crypto_name = 'Quorvex' AND age <= 180
"""

RECENT_ROWS_SQL = f"""{_STORE}, {_HISTORY}
SELECT date, close, predicted_volatility, future_volatility_7d FROM history
WHERE crypto_name = 'Quorvex' AND age <= 20
"""

VIEW_DRILLDOWNS_SQL = f"""{_STORE}, {_HISTORY},
v AS (SELECT view_id, {_strip('crypto_name')} AS asset,
             least(greatest(coalesce(horizon_days, 180), 60), 365) AS horizon FROM watch_views)
SELECT v.view_id, h.date, h.close, h.predicted_volatility, h.future_volatility_7d
FROM v JOIN history h ON h.crypto_name = v.asset AND h.age <= v.horizon
"""

RAW_BAR_AUDIT_SQL = f"""
WITH {_INTERPOLATED},
first_rows AS (SELECT * FROM kept WHERE date IS NOT NULL),
copies AS (SELECT c.crypto_name, c.date, c.row_id <> f.row_id AS repeated,
                  {" OR ".join(f"c.{v} IS DISTINCT FROM f.{v}" for v in _VALUES)} AS differs
           FROM coerced c LEFT JOIN first_rows f ON f.crypto_name = c.crypto_name AND f.date = c.date),
rows_by_asset AS (SELECT crypto_name, count(*) AS raw_rows, count(*) FILTER (WHERE date IS NULL) AS undated_rows,
                         count(*) FILTER (WHERE date IS NOT NULL AND repeated) AS repeated_rows,
                         count(*) FILTER (WHERE date IS NOT NULL AND repeated AND differs) AS conflicting_rows
                  FROM copies GROUP BY crypto_name),
clean AS (SELECT f.crypto_name, f.date,
                 {" + ".join(f"CAST(k.{v} IS NULL AND f.{v} IS NOT NULL AS INT)" for v in _VALUES)} AS filled,
                 {" + ".join(f"CAST(f.{v} IS NULL AS INT)" for v in _VALUES)} AS unfilled
          FROM filled f JOIN first_rows k ON f.crypto_name = k.crypto_name AND f.date = k.date)
SELECT r.crypto_name, r.raw_rows, r.undated_rows, r.repeated_rows, r.conflicting_rows, count(c.date) AS clean_rows,
       CAST(coalesce(sum(c.filled), 0) AS BIGINT) AS filled_values,
       CAST(coalesce(sum(c.unfilled), 0) AS BIGINT) AS unfilled_values,
       min(c.date) AS first_date, max(c.date) AS last_date, max(c.date) - min(c.date) + 1 - count(c.date) AS missing_days
FROM rows_by_asset r LEFT JOIN clean c USING (crypto_name)
GROUP BY r.crypto_name, r.raw_rows, r.undated_rows, r.repeated_rows, r.conflicting_rows
"""

INPUT_DRIFT_REPORT_SQL = f"""{_STORE}, {_POSITIONED},
parts AS (SELECT *, position < {_TRAIN_CUT} AS older FROM in_time_order),
cells AS ({" UNION ALL ".join(f"SELECT '{c}' AS feature, CAST({c} AS DOUBLE) AS v, older FROM parts" for c in NUMERIC_INPUTS)}),
sizes AS (SELECT feature, count(v) FILTER (WHERE older) AS n, count(v) FILTER (WHERE NOT older) AS m,
                 count(*) FILTER (WHERE older) AS all_n, count(*) FILTER (WHERE NOT older) AS all_m
          FROM cells GROUP BY feature),
steps AS (SELECT feature, v, sum(count(*) FILTER (WHERE older)) OVER upto AS a,
                 sum(count(*) FILTER (WHERE NOT older)) OVER upto AS b
          FROM cells WHERE v IS NOT NULL GROUP BY feature, v WINDOW upto AS (PARTITION BY feature ORDER BY v)),
assets AS (SELECT crypto_name, count(*) FILTER (WHERE older) / (SELECT count(*) FROM parts WHERE older) AS a,
                  count(*) FILTER (WHERE NOT older) / (SELECT count(*) FROM parts WHERE NOT older) AS b
           FROM parts GROUP BY crypto_name)
SELECT s.feature, 1 - n / all_n AS train_null_share, 1 - m / all_m AS test_null_share,
       max(CASE WHEN n > 0 AND m > 0 THEN abs(a / n - b / m) END) AS distance
FROM sizes s LEFT JOIN steps USING (feature) GROUP BY s.feature, n, m, all_n, all_m
UNION ALL SELECT 'crypto_name', 0.0, 0.0, sum(abs(a - b)) / 2 FROM assets
"""

ALERT_EPISODES_SQL = f"""{_STORE},
scored AS (SELECT crypto_name, as_of_date AS date, predicted_volatility AS p,
                  coalesce(predicted_volatility >= 0.05 AND NOT isnan(predicted_volatility), false) AS high
           FROM vol_forecasts
           QUALIFY row_number() OVER (PARTITION BY crypto_name, as_of_date ORDER BY scored_at DESC, forecast_id DESC) = 1),
numbered AS (SELECT *, row_number() OVER (PARTITION BY crypto_name ORDER BY date)
                       - row_number() OVER (PARTITION BY crypto_name, high ORDER BY date) AS run,
                    date = max(date) OVER (PARTITION BY crypto_name) AS latest FROM scored)
SELECT n.crypto_name, min(n.date) AS start_date, max(n.date) AS end_date, count(*) AS forecasts,
       max(p) AS peak_prediction, bool_or(latest) AS ongoing, count(s.date) AS realized,
       count(*) FILTER (WHERE s.future_volatility_7d >= 0.05) AS confirmed
FROM numbered n LEFT JOIN store s ON s.crypto_name = n.crypto_name AND s.date = n.date
WHERE n.high GROUP BY n.crypto_name, run
"""

TOP_CAP_PRICE_TRENDS_SQL = f"""
WITH t AS (
  SELECT coalesce(crypto_name, 'nan') AS crypto_name, {_date('date')} AS d, row_id,
         {_num_keep_inf('market_cap')} AS cap, {_num_keep_inf('close')} AS close
  FROM price_bars),
latest AS (SELECT n.crypto_name, l.cap FROM (SELECT DISTINCT crypto_name FROM t) n
           LEFT JOIN (SELECT crypto_name, cap FROM (
                        SELECT crypto_name, cap, row_number() OVER (
                          PARTITION BY crypto_name ORDER BY d IS NULL DESC, d DESC, row_id DESC) AS rn
                        FROM t WHERE cap IS NOT NULL) WHERE rn = 1) l USING (crypto_name)),
top AS (SELECT crypto_name FROM latest ORDER BY cap DESC NULLS LAST, crypto_name LIMIT 5)
SELECT crypto_name, d AS date, avg(close) AS close FROM t
WHERE crypto_name IN (SELECT crypto_name FROM top) AND d IS NOT NULL
GROUP BY crypto_name, d
"""

_PROFILE_ORDER = "(PARTITION BY crypto_name ORDER BY d ASC NULLS LAST, row_id)"
_TYPED_CLOSE = f"""
t AS (SELECT coalesce(crypto_name, 'nan') AS crypto_name, {_date('date')} AS d, row_id,
             {_num_keep_inf('close')} AS close FROM price_bars)
"""

MEAN_VOLATILITY_RANKING_SQL = f"""
WITH {_TYPED_CLOSE},
filled AS (SELECT *, last_value(close IGNORE NULLS) OVER (PARTITION BY crypto_name ORDER BY d ASC NULLS LAST, row_id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ff FROM t),
rets AS (SELECT *, CASE WHEN lag(ff) OVER {_PROFILE_ORDER} IS NULL OR lag(ff) OVER {_PROFILE_ORDER} = 0 THEN NULL
                        ELSE ff / lag(ff) OVER {_PROFILE_ORDER} - 1 END AS ret FROM filled),
vols AS (SELECT crypto_name,
                CASE WHEN count(CASE WHEN isfinite(ret) THEN ret END) OVER w7 = 7 THEN stddev_samp(ret) OVER w7 END AS v
         FROM rets WINDOW w7 AS (PARTITION BY crypto_name ORDER BY d ASC NULLS LAST, row_id
                                 ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)),
means AS (SELECT crypto_name, avg(v) AS mean_vol FROM vols GROUP BY crypto_name)
SELECT row_number() OVER (ORDER BY mean_vol DESC NULLS LAST, crypto_name) AS rank, crypto_name, mean_vol
FROM means ORDER BY mean_vol DESC NULLS LAST, crypto_name LIMIT 5
"""

_RETURNS = f"""
{_TYPED_CLOSE},
lagged AS (SELECT *, lag(close) OVER {_PROFILE_ORDER} AS prev, row_number() OVER {_PROFILE_ORDER} AS rn FROM t),
raw_returns AS (SELECT ln(greatest(close, 1e-9)) - ln(greatest(prev, 1e-9)) AS x FROM lagged
                WHERE rn > 1 AND close IS NOT NULL AND prev IS NOT NULL),
ret AS (SELECT x FROM raw_returns WHERE isfinite(x))
"""


def _edge(i: str) -> str:
    return f"(CASE WHEN {i} >= 100 THEN hi ELSE lo + {i} * w END)"


RETURN_HISTOGRAM_SQL = f"""
WITH {_RETURNS},
st AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
              CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM ret),
sw AS (SELECT lo, hi, (hi - lo) / 100 AS w FROM st),
g0 AS (SELECT x, lo, hi, w, least(greatest(floor((x - lo) / w), 0), 99) AS k0 FROM ret, sw),
g1 AS (SELECT *, CASE WHEN x < {_edge('k0')} THEN k0 - 1 ELSE k0 END AS k1 FROM g0),
g2 AS (SELECT *, CASE WHEN k1 < 99 AND x >= {_edge('(k1 + 1)')} THEN k1 + 1 ELSE k1 END AS k FROM g1),
counts AS (SELECT CAST(k + 1 AS BIGINT) AS bin, count(*) AS n FROM g2 GROUP BY k)
SELECT CAST(b.bin AS BIGINT) AS bin, lo + (b.bin - 1) * w AS bin_lo,
       CASE WHEN b.bin = 100 THEN hi ELSE lo + b.bin * w END AS bin_hi, coalesce(c.n, 0) AS n
FROM range(1, 101) AS b(bin) CROSS JOIN sw LEFT JOIN counts c ON c.bin = b.bin
"""

RETURN_DENSITY_SQL = f"""
WITH {_RETURNS},
st AS (SELECT count(*) AS n, min(x) AS lo, max(x) AS hi, stddev_samp(x) AS s FROM ret),
pars AS (SELECT lo, hi, s * pow(n, -0.2) AS h, (hi - lo) / 100 AS w FROM st),
grid AS (SELECT i, CASE WHEN i = 199 THEN hi ELSE i * ((hi - lo) / 199) + lo END AS gx, h, w
         FROM range(200) AS t(i) CROSS JOIN pars)
SELECT CAST(i + 1 AS BIGINT) AS point, gx AS x,
       sum(exp(-0.5 * pow((gx - x) / h, 2))) * (w / h / sqrt(2 * pi())) AS density
FROM grid CROSS JOIN ret GROUP BY i, gx, h, w
"""


def _corr(a: str, b: str) -> str:
    if a == b:
        return (f"CASE WHEN regr_count({a}, {b}) >= 2 AND regr_sxx({a}, {b}) > 0 AND regr_syy({a}, {b}) > 0 "
                f"THEN 1.0 END")
    return (f"CASE WHEN regr_count({a}, {b}) >= 2 AND regr_sxx({a}, {b}) > 0 AND regr_syy({a}, {b}) > 0 "
            f"THEN regr_sxy({a}, {b}) / sqrt(regr_sxx({a}, {b}) * regr_syy({a}, {b})) END")


CORRELATION_MATRIX_SQL = (
    "WITH v AS (SELECT " + ", ".join(f"{_num(c)} AS {c}" for c in _VALUES) + " FROM price_bars) "
    + " UNION ALL ".join(f"SELECT '{a}' AS col_a, '{b}' AS col_b, {_corr(a, b)} AS r FROM v"
                         for a in _VALUES for b in _VALUES)
)

PROFILE_RAW_BARS_SQL = f"""
WITH summary AS ({DATASET_SUMMARY_SQL}), missing AS ({MISSING_PROFILE_SQL}), ranking AS ({MEAN_VOLATILITY_RANKING_SQL})
SELECT 'summary' AS section, CAST(1 AS BIGINT) AS rank, 'observations' AS item, format('{{:,}}', rows) AS value
FROM summary
UNION ALL SELECT 'summary', 2, 'assets', CAST(assets AS VARCHAR) FROM summary
UNION ALL SELECT 'summary', 3, 'start_date', strftime(start_date, '%Y-%m-%d') FROM summary
UNION ALL SELECT 'summary', 4, 'end_date', strftime(end_date, '%Y-%m-%d') FROM summary
UNION ALL SELECT 'missing', rank, column_name, CAST(missing_pct AS VARCHAR) FROM missing
UNION ALL SELECT 'volatility', rank, crypto_name, format('{{:.4f}}', mean_vol) FROM ranking
"""

ORACLES = {
    "alert_episodes": (ALERT_EPISODES_SQL, ["crypto_name", "start_date"]),
    "mean_volatility_ranking": (MEAN_VOLATILITY_RANKING_SQL, ["rank"]),
    "return_histogram": (RETURN_HISTOGRAM_SQL, ["bin"]),
    "return_density": (RETURN_DENSITY_SQL, ["point"]),
    "correlation_matrix": (CORRELATION_MATRIX_SQL, ["col_a", "col_b"]),
    "profile_raw_bars": (PROFILE_RAW_BARS_SQL, ["section", "rank"]),
    "load_raw_bars": (LOAD_RAW_BARS_SQL, ["ingest_order"]),
    "asset_features": (ASSET_FEATURES_SQL, ["crypto_name", "date"]),
    "build_feature_store": (FEATURE_STORE_SQL, ["crypto_name", "date"]),
    "read_feature_store": (FEATURE_STORE_SQL, ["crypto_name", "date"]),
    "stream_latest_forecasts": (LATEST_FORECAST_PER_ASSET_SQL, ["crypto_name"]),
    "asset_history": (ASSET_HISTORY_SQL, ["date"]),
    "predicted_vs_realized": (PREDICTED_VS_REALIZED_SQL, ["date", "series"]),
    "recent_rows": (RECENT_ROWS_SQL, ["date"]),
    "view_drilldowns": (VIEW_DRILLDOWNS_SQL, ["view_id", "date"]),
    "top_cap_price_trends": (TOP_CAP_PRICE_TRENDS_SQL, ["crypto_name", "date"]),
    "ema_macd": (EMA_MACD_SQL, ["crypto_name", "date"]),
    "rsi_14": (RSI_14_SQL, ["crypto_name", "date"]),
    "model_feature_list": (MODEL_FEATURE_LIST_SQL, ["feature"]),
    "interpolate_bar_gaps": (INTERPOLATE_BAR_GAPS_SQL, ["crypto_name", "date"]),
    "clean_bars": (CLEAN_BARS_SQL, ["crypto_name", "date"]),
    "log_returns": (LOG_RETURNS_SQL, ["crypto_name", "date"]),
    "true_range_atr": (TRUE_RANGE_ATR_SQL, ["crypto_name", "date"]),
    "rolling_price_stats": (ROLLING_PRICE_STATS_SQL, ["crypto_name", "date"]),
    "realized_volatility": (REALIZED_VOLATILITY_SQL, ["crypto_name", "date"]),
    "bollinger_bandwidth": (BOLLINGER_BANDWIDTH_SQL, ["crypto_name", "date"]),
    "momentum": (MOMENTUM_SQL, ["crypto_name", "date"]),
    "volume_zscore": (VOLUME_ZSCORE_SQL, ["crypto_name", "date"]),
    "liquidity_features": (LIQUIDITY_FEATURES_SQL, ["crypto_name", "date"]),
    "range_features": (RANGE_FEATURES_SQL, ["crypto_name", "date"]),
    "calendar_features": (CALENDAR_FEATURES_SQL, ["crypto_name", "date"]),
    "forward_volatility_label": (FORWARD_VOLATILITY_LABEL_SQL, ["crypto_name", "date"]),
    "asset_list": (ASSET_LIST_SQL, ["crypto_name"]),
    "view_alert_counts": (VIEW_ALERT_COUNTS_SQL, ["view_id"]),
    "view_watchlists": (VIEW_WATCHLISTS_SQL, ["view_id", "crypto_name"]),
    "typed_raw_bars": (TYPED_RAW_BARS_SQL, ["ingest_order"]),
    "coerce_bar_values": (COERCE_BAR_VALUES_SQL, ["row_id"]),
    "compact_market_cap": (COMPACT_MARKET_CAP_SQL, ["crypto_name"]),
    "watchlist": (WATCHLIST_SQL, ["crypto_name"]),
    "normalize_asset_names": (NORMALIZE_ASSET_NAMES_SQL, ["raw_name"]),
    "first_bar_per_day": (FIRST_BAR_PER_DAY_SQL, ["crypto_name", "date"]),
    "dataset_summary": (DATASET_SUMMARY_SQL, []),
    "missing_profile": (MISSING_PROFILE_SQL, ["rank"]),
    "latest_market_cap": (LATEST_MARKET_CAP_SQL, ["crypto_name"]),
    "latest_forecast_per_asset": (LATEST_FORECAST_PER_ASSET_SQL, ["crypto_name"]),
    "risk_bands": (RISK_BANDS_SQL, ["crypto_name"]),
    "market_snapshot": (MARKET_SNAPSHOT_SQL, []),
    "large_caps_focus": (LARGE_CAPS_FOCUS_SQL, ["crypto_name"]),
    "smaller_caps_focus": (SMALLER_CAPS_FOCUS_SQL, ["crypto_name"]),
    "alert_breaches": (ALERT_BREACHES_SQL, ["crypto_name"]),
}
