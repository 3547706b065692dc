"""Readers for the corpus, its side tables and word lists, and the report writer."""
