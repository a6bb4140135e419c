"""Preparation of text collections for language-model training.

Each module holds one operator that takes and returns DataFrames:

==================  =========================================================
``binary_search``   exact nearest binary codes by multi-index hashing
``pseudonyms``      format-preserving pseudonyms for personal data
``quality``         graded quality model and document selection
``packing``         cost-balanced packing of documents into token sequences
``templates``       main text of web pages, site templates removed
``contamination``   benchmark passages found in documents, edits included
``near_duplicates`` SimHash fingerprints and groups of near copies
``archives``        WARC archives in Zstandard frames with a dictionary
``token_files``     token ids in directly addressable files
``repeated_lines``  removal of multi-line passages that repeat
``importance``      documents drawn to resemble a target collection
``mixing``          sources interleaved at target weights
``whitening``       embeddings on uncorrelated components of equal variance
==================  =========================================================

``queries`` applies them to the tables of a folder. Nothing else in the
library imports this subpackage.
"""
