"""Preparation of language-model training data: extraction, filtering, deduplication, mixing and formatting."""
