"""Structured Streaming jobs over live sale events. Each job resumes from its checkpoint."""
