"""Batch jobs that orchestrate cleaning, models and chart data under one output directory."""
