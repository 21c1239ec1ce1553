"""DataFrame -> DataFrame operators over price bars, features, forecasts and dashboard views."""
