"""Operators that prepare a text corpus for training language models.

Requires numpy, pyarrow, xxhash, tokenizers and sentencepiece. Nothing else in termloom depends on
this package. See README.md in this directory for a description of each operator.
"""
