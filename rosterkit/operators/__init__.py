"""Reusable DataFrame operators; none knows anything about unions or lists."""
