"""Operators that prepare text corpora for training language models. The rest of the library doesn't use them.

Unless documented otherwise, an operator returns every input row, including duplicates, with its output
columns added. Input columns with the same names are overwritten, and all others pass through unchanged,
including nulls. Empty input produces an empty result with the same output schema.
"""
