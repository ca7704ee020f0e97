"""Jobs for the category table: contents, growth and cleanup."""
