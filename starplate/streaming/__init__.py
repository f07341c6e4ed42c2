"""Structured Streaming jobs. Each run resumes from its checkpoint, processes all new data and stops."""
