"""Operators that prepare text corpora and embeddings for training language models."""

from wafscope.session import ship_with_tasks

# Covers every module of this package: executors need no copy of it.
ship_with_tasks(__name__)
