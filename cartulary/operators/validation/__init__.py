"""Validation rules for submitted filings. Each check returns one row per violation."""
