"""Readers and writers: the delivered tables, the clean panel, shards, corrections and CSV."""
