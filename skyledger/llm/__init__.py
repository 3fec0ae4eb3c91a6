"""Text corpus preprocessing for language model training.

The text operators take a DataFrame with an integer ``doc_id`` and a string ``text``. Per-document
operators add their output columns without a shuffle, overwriting any existing columns with the
same names. Nothing else in the library depends on this package.
"""
