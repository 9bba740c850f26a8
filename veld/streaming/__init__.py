"""Structured Streaming jobs: topics, decoding, summaries, tick persistence, CRM apply and drop ingest."""
