"""Helpers that build input tables and compare results."""
