"""Structured Streaming: message sources, idempotent sinks and the stream scoring job."""
