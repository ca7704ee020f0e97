"""Estimates, suggestions and forecasts."""
