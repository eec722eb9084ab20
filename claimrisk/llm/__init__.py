"""Operators for preparing training text: archives, tokens, duplicates, quality and sampling."""
