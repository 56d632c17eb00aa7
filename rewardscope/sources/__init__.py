"""Schemas, readers, payload parsing and table writers."""
