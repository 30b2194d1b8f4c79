"""Batch jobs that read one storage layer and write the next. Each is safe to rerun if interrupted."""
