"""Readers: archive tables under declared schemas, crawl snapshots, saved HTML."""
