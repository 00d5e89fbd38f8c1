"""Structured Streaming jobs over arriving cart records."""
