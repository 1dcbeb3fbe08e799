"""Readers of the raw feeds and writers of the layered tables."""
