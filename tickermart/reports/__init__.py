"""Reports on the fact table and on the market as a whole."""
