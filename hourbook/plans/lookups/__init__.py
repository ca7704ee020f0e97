"""Queries for searching and listing stored events."""
