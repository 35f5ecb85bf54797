"""Batch jobs: entry points that read a feed or a store and write tables, views or files."""
