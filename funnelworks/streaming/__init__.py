"""Structured Streaming jobs that keep the session tables current as drop files land."""
