"""Collector feed readers, table storage and file exports."""
