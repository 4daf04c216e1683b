"""Readers and writers: input tables, corpora, configuration documents, results."""
