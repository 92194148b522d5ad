"""Batch jobs that load sales from CSV exports and messages into the star schema."""
