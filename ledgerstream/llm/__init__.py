"""Operators for preparing language-model training data.

Each module holds one operator with a general interface (DataFrame in,
DataFrame out). ``jobs`` applies the operators to the ``documents``, ``pages``
and ``embeddings`` tables of a data folder. ``columns``, ``components`` and
``words`` are shared helpers.

- ``line_labels``: content or boilerplate per line, by a linear-chain CRF
- ``simhash_dedup``: near copies by SimHash, joined on a binary trie
- ``vector_dedup``: near-equal embeddings by E8 lattice hashing
- ``secret_scan``: credentials, by patterns and a character network
- ``personal_data``: personal data, by patterns, checksums and context
- ``url_filter``: URL rules indexed by their rarest token
- ``warc``: WARC archives as a Spark data source
- ``mixing``: sources mixed to target weights
- ``co_training``: document quality from two classifiers that teach each other
- ``hard_negatives``: rows of other labels that score just below an anchor's positives
- ``phrases``: phrases that occur more often than chance, from FM-indexes per shard
- ``token_counts``: token counts by counting byte-pair merges
- ``packing``: documents packed into fixed-length token sequences
"""
