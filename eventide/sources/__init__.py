"""Readers and generators for the click tables."""
