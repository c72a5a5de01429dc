"""Text corpus preparation for language model training: filtering, deduplication and mixing.

Operators take DataFrames with an integer ``doc_id`` column and a ``text`` column. Other columns may
have any name. Columns added by an operator replace input columns of the same name. Empty input
produces empty output.
"""
