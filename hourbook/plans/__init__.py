"""Batch jobs, by subject.

Every job is a function of a session and a folder of tables, with keyword parameters, that returns
a DataFrame. Jobs that change tables write to the store at ``store_dir``; without one they make a
trial run in a new folder.
"""
