"""Tokenisers for document text, as JVM-side column expressions.

* ``standard``   lower-cased maximal runs of Unicode letters or decimal digits
* ``letter``     lower-cased runs of letters only
* ``whitespace`` runs of non-white-space characters, case kept

``fold`` removes accents after lower-casing (``é`` -> ``e``).
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

TOKEN_PATTERNS = {
    "standard": r"[\p{L}\p{Nd}]+",
    "letter": r"\p{L}+",
    "whitespace": r"\S+",
}
LOWERED = {"standard": True, "letter": True, "whitespace": False}
WORD_CHAR = r"[\p{L}\p{Nd}]"


@pandas_udf(StringType())
def fold_accents(text: pd.Series) -> pd.Series:
    # Unicode decomposition has no JVM-side SQL function; strip combining marks here.
    def fold(s):
        if s is None:
            return None
        bare = "".join(ch for ch in unicodedata.normalize("NFD", s) if not unicodedata.combining(ch))
        return unicodedata.normalize("NFC", bare)  # puts Hangul syllables together again

    return text.map(fold)


def tokenize(text: Column, mode: str = "standard", fold: bool = False) -> Column:
    """Array of tokens of ``text`` in order (null text gives null)."""
    if mode not in TOKEN_PATTERNS:
        raise ValueError(f"mode must be one of {sorted(TOKEN_PATTERNS)}")
    source = F.lower(text) if LOWERED[mode] else text
    if fold:
        source = fold_accents(source)
    return F.regexp_extract_all(source, F.lit(TOKEN_PATTERNS[mode]), 0)


def standard_tokens(text: Column) -> Column:
    return tokenize(text, "standard")
