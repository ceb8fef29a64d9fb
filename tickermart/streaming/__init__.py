"""Streaming jobs that process all available input, update stored tables and then stop."""
