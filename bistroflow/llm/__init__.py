"""Operators for preparing language-model training data.

Each module is one operator over DataFrames:

* :mod:`~bistroflow.llm.repeats`: remove long strings that occur more than once
* :mod:`~bistroflow.llm.pieces`: SentencePiece encoding and decoding
* :mod:`~bistroflow.llm.quality`: quality classifier trained from heuristic votes
* :mod:`~bistroflow.llm.html`: visible text of HTML pages
* :mod:`~bistroflow.llm.chat`: chat formatting with loss masks
* :mod:`~bistroflow.llm.packing`: length buckets and token-budget batches
* :mod:`~bistroflow.llm.fingerprints`: document fingerprints that can be subtracted
* :mod:`~bistroflow.llm.neighbours`: approximate nearest neighbours
* :mod:`~bistroflow.llm.language`: language identification
* :mod:`~bistroflow.llm.near_copies`: near-duplicate groups
* :mod:`~bistroflow.llm.shards`: reproducible shuffling into equal shards
* :mod:`~bistroflow.llm.divergence`: how word use differs between sources
* :mod:`~bistroflow.llm.whitening`: whitening of embeddings

:mod:`~bistroflow.llm.queries` applies them to whole tables.  Nothing else in
the library imports this package.
"""

from bistroflow.session import ship_code_with_tasks

# The operators run Python functions of this package in tasks, also where executors don't have it installed.
ship_code_with_tasks()
