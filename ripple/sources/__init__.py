"""Readers and writers: landed tables, raw collector JSON, and the text formats."""

from ripple.sources.tables import read_lines, read_text_lines, read_tweets, table_path

__all__ = ["read_lines", "read_text_lines", "read_tweets", "table_path"]
