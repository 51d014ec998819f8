"""Readers and writers: declared table schemas, CSV, HTML tables and JSON replies."""
