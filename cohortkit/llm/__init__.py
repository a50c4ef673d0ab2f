"""Prepare text for training language models: filter, deduplicate, pseudonymise and tokenize it.

Operators take a DataFrame with ``doc_id`` and ``text``; with ``page_id``, ``url`` and ``html``; or
with ``conv_id``, ``turn``, ``role`` and ``text``. Extra columns are ignored, regardless of name.
Nothing else in the library imports this package.
"""
