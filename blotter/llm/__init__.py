"""Text corpus preparation for language model training.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column; some
also read ``lang`` or ``source``. All other columns are ignored, regardless of name. ``queries``
applies each operator to a directory of tables.
"""
