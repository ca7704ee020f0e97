"""Collaboration network analysis."""
