"""Incremental loads. Each takes new rows and a store, and returns changes for the caller to commit atomically."""
