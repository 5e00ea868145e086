"""Text corpus preprocessing for language model training: extraction, filtering, deduplication and packing.

A corpus is a DataFrame with an integer `doc_id` and a string `text`. Additional columns with any names are allowed.
Null text is always treated as an empty string. Nothing else in the library depends on this package.
"""
