"""Declared schemas, source readers, extract writers and model storage."""
