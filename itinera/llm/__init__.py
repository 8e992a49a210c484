"""Text corpus preparation for language model training: filtering, deduplication, mixing and tokenization.

Every operator takes a DataFrame with ``doc_id`` and ``text`` columns. The ``documents`` module defines how all
operators handle edge cases, and ``queries`` runs each operator on a stored corpus.
"""

from itinera.session import register_pickle_by_value

register_pickle_by_value(__name__)
