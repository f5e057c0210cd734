"""Batch jobs that wire operators to sources: single tables, full refresh and incremental loads."""
