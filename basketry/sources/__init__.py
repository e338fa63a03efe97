"""Declared schemas, typed table loading, file helpers and sinks."""
