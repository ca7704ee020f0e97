"""Operators that turn a raw corpus into training data for language models.

All operators apply three rules to malformed input. Rows with a null id are dropped, because results
could not reference them. Rows are deduplicated by id, keeping the one whose content sorts last.
Null text is treated as empty. Extra columns are ignored or passed through, regardless of name.
"""
