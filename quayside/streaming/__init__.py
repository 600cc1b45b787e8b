"""Structured Streaming jobs: continuous landing loads, silver upserts and monitors.

Each job writes through ``foreachBatch`` into run-log tables keyed by the
micro-batch id, or through a file sink, with progress kept in a
checkpoint; a restarted query replays an unfinished batch into the same
run folder, so no row is lost or written twice.
"""
