"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, an operator takes a DataFrame with a ``text`` column, returns one row
per input row (including duplicates), and adds its results as columns. Other columns pass through,
but a result column overwrites an input column of the same name. Null text is treated as an empty
string, and an empty input produces an empty result with the usual schema.
"""
