"""Queue workers built on Structured Streaming."""
