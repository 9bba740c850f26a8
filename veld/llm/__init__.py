"""Operators for language-model training data: extraction, filtering, de-duplication and packing."""
