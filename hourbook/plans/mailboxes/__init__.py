"""Synced mailboxes and their time zones."""
