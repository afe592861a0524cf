"""Operators that prepare text for training language models. Nothing else in the library depends on them.

Each operator takes a DataFrame with ``doc_id`` and ``text``, or with ``vec_id`` and ``embedding``. No other columns
are read unless documented, so extra columns can have any name. Null text is treated as an empty string, and empty
input produces empty output. ``jobs`` applies each operator to a directory of tables.
"""
