"""Preparing text for language-model training: scoring, deduplication, filtering, mixing, encoding."""
