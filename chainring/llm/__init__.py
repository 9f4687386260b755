"""Operators that prepare text corpora for training language models.

Each module is one operator over a `documents`, `embeddings` or
`conversations` DataFrame and can be used alone; nothing outside this
subpackage imports it.
"""
