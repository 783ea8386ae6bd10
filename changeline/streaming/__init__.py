"""Structured Streaming jobs: landing the topic, the streaming rollup, per-day counts and the
stateful feed relay, with key-based merges of micro-batch results."""
