"""Operators that turn a document corpus into language-model training data.

Each module holds one operator on DataFrames and the report that applies it to
the ``documents`` or ``pages`` table of a folder:

``quality``       rule votes combined by weak supervision
``simhash``       near-duplicate groups by SimHash fingerprints
``boilerplate``   lines that many sites share
``decontaminate`` passages of evaluation sets found in the corpus
``secrets``       credentials found through a trigram index
``mixture``       sampling sources to target weights
``language_model`` hierarchical Pitman-Yor scoring
``token_files``   token ids in patched frame-of-reference blocks
``warc``          indexed web archives
``sharding``      uniform shuffle into shards of exact size
``prefix_tree``   beginnings that conversations share
``chat_format``   conversations as training text with a loss mask
``manifest``      Merkle manifest that single documents are checked against
"""
