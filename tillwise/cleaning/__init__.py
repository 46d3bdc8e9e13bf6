"""Cleaning rules for the raw tables, shared by all downstream models and charts."""
