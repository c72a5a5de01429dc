"""Structured Streaming jobs that update tables incrementally from files, filings and labels."""
