"""Structured Streaming: file sources, running aggregates and exactly-once sinks."""
