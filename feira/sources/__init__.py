"""Declared schemas, table readers and writers for the raw, bronze, silver and gold zones."""
