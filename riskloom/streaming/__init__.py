"""Structured Streaming jobs for intake and KPI maintenance."""
