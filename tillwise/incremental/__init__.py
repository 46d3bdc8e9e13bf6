"""Incremental batch updates to stored tables, without reprocessing historical data."""
