"""Structured Streaming jobs that keep the crawl extracts and the model current."""
