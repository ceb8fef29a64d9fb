"""Data quality checks for incoming data and stored tables. Loads do not validate prices, so errors surface here."""
