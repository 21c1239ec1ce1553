"""Column-level helpers: text parsing, safe arithmetic and display formatting."""
