"""Dashboard tables for every saved view at once.

A view's watchlist depends only on its focus lens, and only three lenses
differ ('Large caps', 'Smaller caps', everything else).  The three watchlists
are at most 30 rows, so they are computed once and broadcast to the views.
Alert counts sort the predictions and the distinct thresholds of all views
together: a threshold's place in that order tells how many predictions reach it,
so no view or threshold is paired with assets, and there may be any number of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from volspark.functions.parsing import strip_edges
from volspark.operators import monitor
from volspark.operators.splits import with_global_position

LENSES = [monitor.LARGE_CAPS, monitor.SMALLER_CAPS, monitor.ALL_ASSETS]
WHOLE_SNAPSHOT = "whole snapshot"


def view_settings(views: DataFrame) -> DataFrame:
    """Effective settings: default threshold 0.05, lens class, stripped asset, clamped horizon."""
    mode = F.col("focus_mode")
    lens = (F.when(mode == F.lit(monitor.LARGE_CAPS), F.lit(monitor.LARGE_CAPS))
            .when(mode == F.lit(monitor.SMALLER_CAPS), F.lit(monitor.SMALLER_CAPS))
            .otherwise(F.lit(monitor.ALL_ASSETS)))
    return views.select(
        "view_id",
        F.coalesce(F.col("alert_threshold"), F.lit(monitor.DEFAULT_THRESHOLD)).alias("threshold"),
        lens.alias("lens"),
        strip_edges("crypto_name").alias("asset"),
        monitor.clamp_horizon(F.col("horizon_days")).alias("horizon"),
    )


def _lens_frames(snapshot: DataFrame) -> DataFrame:
    """Focus rows tagged with their lens (a row may belong to several lenses)."""
    frames = [monitor.focus_set(snapshot, lens).withColumn("lens", F.lit(lens)) for lens in LENSES]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def view_watchlists(views: DataFrame, snapshot: DataFrame) -> DataFrame:
    lists = None
    for lens in LENSES:
        w = monitor.watchlist(snapshot, lens).withColumn("lens", F.lit(lens))
        lists = w if lists is None else lists.unionByName(w)
    settings = view_settings(views).select("view_id", "lens")
    return settings.join(F.broadcast(lists), "lens").select(
        "view_id", "rank", "crypto_name", "risk_level", "predicted_text", "market_cap_text")


def _counts_at_or_above(values: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Per lens and threshold, ``reached``: the number of predictions at or above it.

    In descending order, the rows before a threshold are the predictions that reach it, other
    thresholds, and the rows of earlier lenses; the last two are counted and taken off.
    """
    present = values.select("lens", F.col("predicted_volatility").alias("level")).filter("level IS NOT NULL")
    sizes = {r["lens"]: r["count"] for r in present.groupBy("lens").count().collect()}
    lenses = sorted([*LENSES, WHOLE_SNAPSHOT])
    earlier = F.create_map(*(F.lit(x) for i, lens in enumerate(lenses)
                             for x in (lens, sum(sizes.get(before, 0) for before in lenses[:i]))))
    asked = thresholds.select(F.explode(F.lit(lenses)).alias("lens"), F.col("threshold").alias("level"))
    order = [F.col("lens").asc(), F.col("level").desc()]
    both = present.withColumn("asked", F.lit(0)).union(asked.withColumn("asked", F.lit(1)))
    among_all = with_global_position(both, [*order, F.col("asked").asc()], "place").filter("asked = 1")
    among_asked = with_global_position(asked, order, "rank")
    return among_all.join(among_asked, ["lens", "level"]).select(
        "lens", F.col("level").alias("threshold"),
        (F.col("place") - F.col("rank") - earlier[F.col("lens")]).alias("reached"))


def view_alert_counts(views: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Per view, the rows of its focus set, those at or above its threshold, and the snapshot's share."""
    settings = view_settings(views)
    focus = _lens_frames(snapshot)
    focus_rows = focus.groupBy("lens").agg(F.count(F.lit(1)).alias("focus_rows"))
    columns = ["lens", "predicted_volatility"]
    reached = _counts_at_or_above(
        focus.select(columns).union(snapshot.withColumn("lens", F.lit(WHOLE_SNAPSHOT)).select(columns)),
        settings.select("threshold").distinct())
    shares = reached.filter(F.col("lens") == WHOLE_SNAPSHOT).select(
        "threshold", F.try_divide(F.col("reached").cast("double"), F.lit(snapshot.count())).alias("share_at_or_above"))
    out = (settings.join(F.broadcast(focus_rows), "lens", "left")
           .join(reached.withColumnRenamed("reached", "alert_count"), ["lens", "threshold"], "left")
           .join(shares, "threshold", "left"))
    return out.select(
        "view_id", "threshold",
        F.coalesce(F.col("focus_rows"), F.lit(0)).cast("bigint").alias("focus_rows"),
        F.coalesce(F.col("alert_count"), F.lit(0)).cast("bigint").alias("alert_count"),
        "share_at_or_above",
    )


def view_drilldowns(views: DataFrame, store: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Per view, the drill-down history of its asset over its horizon.

    Histories are computed once per distinct (asset, horizon): the latest
    ``horizon`` store rows of the asset (a per-asset window bounded by the
    asset's days, at most 365 rows kept), joined to the stored forecast of each
    date.  Views then join on (asset, horizon); adaptive skew-join splitting
    handles an asset chosen by many views.
    """
    settings = view_settings(views).filter(F.col("asset").isNotNull())
    wanted = settings.select("asset", "horizon").distinct()
    latest = (store.select("crypto_name", "date", "close", "future_volatility_7d")
              .join(wanted.select(F.col("asset").alias("crypto_name")).distinct(), "crypto_name", "left_semi")
              .withColumn("_age", F.row_number().over(
                  Window.partitionBy("crypto_name")
                  .orderBy(F.col("date").desc()))))
    latest = latest.filter(F.col("_age") <= F.lit(monitor.HORIZON_MAX))
    preds = monitor.forecast_for_date(forecasts).drop("model_name")
    hist = latest.join(preds, ["crypto_name", "date"], "left")
    per_pair = hist.join(wanted.withColumnRenamed("asset", "crypto_name"), "crypto_name").filter(
        F.col("_age") <= F.col("horizon"))
    return settings.join(per_pair.withColumnRenamed("crypto_name", "asset"), ["asset", "horizon"]).select(
        "view_id", "date", "close", "predicted_volatility", "future_volatility_7d")
