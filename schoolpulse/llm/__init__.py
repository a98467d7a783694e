"""Corpus preparation for language-model training: search, cleaning, mixing and packing."""
