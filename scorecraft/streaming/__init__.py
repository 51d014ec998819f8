"""Incremental jobs on Structured Streaming: current-table upserts, the
team-season panel kept up to date, season rebuilds and snapshot ingest."""
