"""Readers and writers for input tables, text, CSV, TSV and bulk JSON files, and stored tables."""
