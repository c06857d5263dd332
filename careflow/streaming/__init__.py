"""Structured Streaming forms of the ledger, audit, merge, count and report jobs."""
