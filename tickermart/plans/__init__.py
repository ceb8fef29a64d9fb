"""Batch jobs that modify a mart: loads, merges, fact table refreshes and maintenance."""
