"""Structured Streaming jobs that keep a store's tables up to date.

Each ``start_...`` function returns the running query. With ``interval_seconds``, the query keeps running and
triggers at most once per interval. Without it, the query processes the available data and stops, which suits
scheduled jobs. In both cases, the next run resumes from the checkpoint in the store.

Watermarks are not used, because corrections and late data can arrive days later and must not be dropped. Results
do not depend on batch boundaries, arrival order or restarts.
"""
