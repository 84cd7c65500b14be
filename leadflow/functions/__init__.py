"""Reusable Column expressions: text rules, phrase lists, patterns, keys."""
