"""Column expressions: id normalisation, tokenising and edge-code decoding.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage codegen.
"""

from graphlens.functions.codes import code_letter_kind, relation_of
from graphlens.functions.text import first_word, strip_one_cr, tab_fields, whitespace_tokens

__all__ = [
    "code_letter_kind",
    "first_word",
    "relation_of",
    "strip_one_cr",
    "tab_fields",
    "whitespace_tokens",
]
