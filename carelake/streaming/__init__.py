"""Structured Streaming jobs over monitor messages, scoring requests and event logs."""
