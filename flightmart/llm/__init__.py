"""Text corpus preprocessing for language model training.

==================== ========================================================================
``likelihood``       document probability over all subword segmentations
``packing``          sequence packing of similar documents in Hilbert curve order
``decontamination``  benchmark contamination detection with spaced seeds
``neighbours``       nearest-neighbour search with a permutation index
``licenses``         fuzzy matching of license notices
``language``         language identification with error-correcting output codes
``toxicity``         toxicity scoring of deobfuscated text
``simhash``          near-duplicate clustering
``pii``              PII detection with patterns and a conditional random field
``warc``             Zstandard-compressed web archives
``conversations``    minimum-cost edits that make conversation roles alternate
``top_k``            exact top-k inner product search over sorted lists
``filter_audit``     removals by each filter under every filter ordering
==================== ========================================================================

The operators take and return DataFrames or columns; ``jobs`` applies each to a directory of tables.
Nothing else in the library depends on this package.
"""
