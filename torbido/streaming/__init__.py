"""Structured Streaming: message sources, running snapshots, scoring, landing."""
