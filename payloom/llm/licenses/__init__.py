"""Detect license notices in documents with a trained paragraph classifier."""
