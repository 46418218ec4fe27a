"""Nearest-neighbour search, recommendations, graph algorithms and matrix operations."""
