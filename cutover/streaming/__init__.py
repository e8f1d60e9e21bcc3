"""Structured Streaming consumers that keep tables current from an inbox."""
