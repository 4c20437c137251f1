"""Structured Streaming jobs: validated loads, deduplication and live KPIs."""
