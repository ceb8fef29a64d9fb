"""Per-ticker price time series analyses, all built on daily bars (see `operators.daily`)."""
