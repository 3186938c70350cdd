"""Preparation of language-model training text: extraction, filtering, dedup, mixing, token files."""
