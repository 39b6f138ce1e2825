"""Batch entry points. Each job reads from a store, writes its output in a single commit and is idempotent."""
