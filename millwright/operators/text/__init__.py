"""Operators for text and stored web pages. Documents are always processed in full."""
