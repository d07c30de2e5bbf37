"""Readers and writers: typed input tables, JSON-lines corpora, the index."""
