"""Structured Streaming jobs over review lines as their files arrive."""
