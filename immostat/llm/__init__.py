"""Preparing text corpora for language-model training: filtering, duplicates, mixing, tokens, files."""
