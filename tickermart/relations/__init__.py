"""Relationships between tickers: renamed securities and co-moving returns."""
