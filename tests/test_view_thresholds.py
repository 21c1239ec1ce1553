"""Alert counts of saved views with more distinct thresholds than any array could well hold."""

from volspark.operators import monitor
from volspark.operators.views import view_alert_counts


def test_many_thresholds(spark):
    views = spark.range(6000).selectExpr(
        "id AS view_id", "id / 6000D AS alert_threshold", "'All assets' AS focus_mode",
        "CAST(NULL AS STRING) AS crypto_name", "60 AS horizon_days")
    snapshot = spark.range(50).selectExpr(
        "CONCAT('asset', id) AS crypto_name", "IF(id = 0, NULL, id / 50D) AS predicted_volatility",
        "CAST(id AS DOUBLE) AS market_cap")
    levels = [i / 50 for i in range(1, 50)]
    found = view_alert_counts(views, snapshot).collect()
    assert len(found) == 6000 and monitor.ALL_ASSETS == "All assets"
    for r in found:
        assert r.alert_count == sum(level >= r.threshold for level in levels)
        assert r.share_at_or_above == r.alert_count / 50
