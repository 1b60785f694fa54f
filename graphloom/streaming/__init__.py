"""Structured Streaming jobs: first-priced dedup of arriving crawl items and the streaming crawl feed."""
