"""Structured Streaming versions of the platform's continuous feeds.

Streams read the event log or the request log as files arriving in a folder.
State (deduplication keys, per-campaign counts, per-person scores) lives in the
checkpoint, so a stopped job restarts where it left off; sinks are idempotent
per micro-batch, so a replayed batch writes nothing new.
"""
