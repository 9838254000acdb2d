"""Preparing text corpora for language-model training: jobs over documents and web pages."""
