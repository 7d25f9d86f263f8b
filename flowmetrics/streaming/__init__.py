"""Structured Streaming: topic and landing-folder sources, live metrics and exactly-once sinks."""
