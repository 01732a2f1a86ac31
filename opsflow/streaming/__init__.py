"""Streaming jobs. Each stores its outputs and checkpoint in one directory and resumes from it."""
