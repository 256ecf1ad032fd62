"""Structured Streaming jobs: continuous ingest, per-tweet maxima, rankings and edges."""
