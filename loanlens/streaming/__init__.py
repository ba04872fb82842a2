"""Structured Streaming jobs for delivered files and the transaction feed. Each resumes from its own checkpoint."""
