"""Readers and writers: landed tables, CSV, JSON documents, text lines, reports and snapshots."""
