"""Text corpus preprocessing for language model training.

The operators filter, deduplicate, tokenize, pack, search and archive documents. They build on the
shared ``linestate`` helpers; nothing else in the library depends on them.
"""
