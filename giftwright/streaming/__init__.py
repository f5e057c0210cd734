"""Structured Streaming jobs that keep warehouse tables current as export files arrive."""
