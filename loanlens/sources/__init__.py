"""Readers and writers. All paths are passed as arguments and can be on any file system accessible to Spark."""
