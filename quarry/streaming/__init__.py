"""Incremental jobs: streams of sensor documents and idempotent batch merges."""
