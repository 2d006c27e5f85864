"""Structured Streaming forms of the refresh and of card scoring."""
