"""Structured Streaming builds of the ledger and the index."""
