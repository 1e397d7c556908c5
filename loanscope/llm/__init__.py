"""Preparing text corpora for language-model training: scoring, deduplication, tokens, mixing."""
