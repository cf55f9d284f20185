"""Frequency counts, word segmentation and spell checking for text corpora."""
