"""Structured Streaming jobs: ride deliveries and landing CSV files."""
