"""Structured Streaming pipelines on live feeds, and jobs that replay stored tables through them."""
