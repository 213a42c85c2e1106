"""The loads as Structured Streaming queries."""
