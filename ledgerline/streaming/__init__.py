"""Streaming jobs: file streams landed in stored tables through idempotent micro-batch writes."""
