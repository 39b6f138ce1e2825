"""Replay filings to compute the state of businesses, their offices, parties and share structures."""
