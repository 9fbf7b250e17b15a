"""Structured Streaming jobs: order-line ingest, customer history, monthly sales."""
