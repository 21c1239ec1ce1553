"""Incremental maintenance: streamed raw bars into the clean panel, streamed forecasts into the snapshot."""
