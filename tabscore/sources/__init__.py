"""Readers and writers: training tables, message streams and sinks."""
