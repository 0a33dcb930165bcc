"""Preparing text corpora for language-model training: filters, joins, scores and encodings."""
