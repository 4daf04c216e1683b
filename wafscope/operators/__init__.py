"""Relational operators over requests, responses and results."""
