"""Structured Streaming versions of the jobs, which process files as they arrive in a directory."""
