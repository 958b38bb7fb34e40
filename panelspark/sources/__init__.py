"""Declared schemas, table readers, sinks and the output workspace."""
