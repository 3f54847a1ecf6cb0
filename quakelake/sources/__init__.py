"""Readers and writers: feed sources, the landing and silver layers, and stored tables."""
