"""Readers and writers of the layer tables."""
