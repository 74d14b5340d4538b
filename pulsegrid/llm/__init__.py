"""Operators that turn web pages and raw documents into training data for language models.

Documents have the columns ``doc_id`` and ``text``; pages have ``page_id``, ``url`` and ``html``; embeddings have
``vec_id``, ``embedding`` and ``label``. Operators read only their required columns, so extra columns can have any name.
"""
