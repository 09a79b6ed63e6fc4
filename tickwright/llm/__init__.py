"""Operators that prepare training text: joins, filters, deduplication, extraction, sharding and tokens."""
