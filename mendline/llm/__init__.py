"""Operators that prepare a text corpus for training language models.

Documents have an integer ``doc_id`` and a ``text`` column. Unless an operator documents otherwise, null text is
treated as empty, text is never truncated, empty input produces empty output, and an output column overwrites
an input column of the same name.
"""
