"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents (``doc_id``,
``text``, ``lang``, ``source``): cleaning, deduplication, mixing, packing and
storage as token ids. ``queries`` applies them to a folder of tables.
Nothing else in the library imports this subpackage.
"""
