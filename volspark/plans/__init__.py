"""Composed jobs.  Each public function takes (spark, data folder, ...) and returns a DataFrame."""
