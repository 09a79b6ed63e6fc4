"""Readers of the landed tables: the raw feed, quotes, the store log and listings."""
