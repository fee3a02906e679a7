"""Structured Streaming jobs: the load, the quarantine and running reports
kept current as downloads and load batches land."""
