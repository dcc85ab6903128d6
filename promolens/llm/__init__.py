"""Operators and jobs that turn a raw text corpus into training data."""
