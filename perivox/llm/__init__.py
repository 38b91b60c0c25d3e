"""Operators that prepare text corpora and crawled pages for language models."""
