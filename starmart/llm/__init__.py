"""Text corpus preparation for language model training: filtering, deduplication, tokenisation and sharding.

A corpus is a table with an integer ``doc_id`` and a ``text`` column. Nothing else in the library
depends on this package.
"""
