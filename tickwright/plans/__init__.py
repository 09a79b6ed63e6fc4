"""Composed jobs: the enrichment pipeline and one function per named query."""
