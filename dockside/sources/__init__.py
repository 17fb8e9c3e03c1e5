"""Data sources and sinks: input tables, the table store, message brokers and HTTP."""
