"""Reusable DataFrame operators (batch and, where noted, streaming)."""
