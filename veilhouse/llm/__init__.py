"""Preprocessing of text corpora and embeddings for language model training.

The rest of the library does not depend on this package. Its Python tasks require the package and the
dependencies of the ``llm`` extra on every executor.
"""
