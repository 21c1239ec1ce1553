"""Readers and writers: raw price files, stored forecasts, dashboard views, the feature store."""
