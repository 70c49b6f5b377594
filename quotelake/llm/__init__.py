"""Operators that prepare training text: filtering, deduplication, extraction, sampling and audits."""
