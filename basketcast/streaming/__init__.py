"""Structured Streaming over the live event feed: landing, quarantine, sessionization and
running aggregates that equal the batch results over the same events."""
