"""Continuously maintained reports over the upload stream, and incremental daily tables."""
