"""Readers and loaders for the catalogue tables."""
