"""Readers and writers for tables, text files, stored indexes, scores and reports."""
