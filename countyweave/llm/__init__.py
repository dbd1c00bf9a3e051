"""Operators that turn a text corpus into training data for language models.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column; some also read ``lang``
or ``source``. Extra columns with any name are allowed. Operators that return their input rows pass those
columns through, overwriting one only if an output column has the same name.
"""
