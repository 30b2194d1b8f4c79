"""Structured Streaming jobs that process the files landed since their last run, then stop.

These jobs don't use watermarks: a newly added coin backfills its full history at once, which a
watermark would drop as late data. Row-level state is therefore kept in Parquet on shared storage,
where it can scale with the data, rather than in the executors' state stores.
"""
