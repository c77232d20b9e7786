"""Readers and writers for corpus, gold and vector files, Parquet tables and scratch storage."""
