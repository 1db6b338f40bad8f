"""The analyses kept up to date over the live result feed (Structured Streaming)."""
