"""Incremental maintenance of written series tables with Structured Streaming."""
