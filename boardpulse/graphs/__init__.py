"""Iterative graph algorithms over user relationships."""
