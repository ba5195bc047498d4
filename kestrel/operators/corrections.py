"""Closest dictionary term for many words at once.

Comparing every word with every term would grow with their product, so pairs meet on keys that
any two texts within two edits must share:

* short terms and words meet on what is left after deleting up to two characters;
* a longer term is cut into three pieces. Two edits leave one piece whole and move it by two
  places at most, so a word only has to hold one of the pieces near its old place.

Every pair that meets is then measured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_EDITS = 2
# Terms up to this length meet by deletions; more would make hundreds of keys a term.
SHORT = 10


def _deletions(texts: Column) -> Column:
    """The given texts, and those with any one character deleted."""
    def shortened(t):
        places = F.when(F.length(t) > 0, F.sequence(F.lit(1), F.length(t))).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.concat(F.substring(t, 1, i - 1), F.substring(t, i + 1, F.length(t))))

    return F.array_distinct(F.concat(texts, F.flatten(F.transform(texts, shortened))))


def _key(length: Column, piece: Column, text: Column) -> Column:
    return F.struct(length.cast("int").alias("length"), piece.cast("int").alias("piece"), text.alias("text"))


def _deletion_keys(text: Column) -> Column:
    return F.transform(_deletions(_deletions(F.array(text))), lambda t: _key(F.lit(0), F.lit(0), t))


def _piece(length: Column, piece: Column) -> tuple[Column, Column]:
    """First place and size of one of the three pieces of a term."""
    start = F.floor(length * piece / 3).cast("int")
    return start + 1, F.floor(length * (piece + 1) / 3).cast("int") - start


def _term_keys(term: Column) -> Column:
    def piece_key(piece):
        start, size = _piece(F.length(term), piece)
        return _key(F.length(term), piece, F.substring(term, start, size))

    pieces = F.transform(F.array(*map(F.lit, range(3))), piece_key)
    return F.when(F.length(term) <= SHORT, _deletion_keys(term)).otherwise(pieces)


def _word_keys(word: Column) -> Column:
    moves = F.array(*map(F.lit, range(-MAX_EDITS, MAX_EDITS + 1)))

    def cut(length, piece, move):
        start, size = _piece(length, piece)
        return _key(length, piece, F.when(start + move > 0, F.substring(word, start + move, size)))

    def cuts(length):
        return F.flatten(F.transform(F.array(*map(F.lit, range(3))), lambda p: F.transform(moves, lambda m: cut(length, p, m))))

    lengths = F.filter(F.transform(moves, lambda m: F.length(word) + m), lambda n: n > SHORT)
    long_keys = F.array_distinct(F.filter(F.flatten(F.transform(lengths, cuts)), lambda k: k["text"].isNotNull()))
    short_keys = F.when(F.length(word) <= SHORT + MAX_EDITS, _deletion_keys(word))
    return F.concat(F.coalesce(short_keys, F.slice(long_keys, 1, 0)), long_keys)


def closest_terms(words: DataFrame, terms: DataFrame) -> DataFrame:
    """``word, correction, edits, df`` for each distinct ``word`` with a term at most two edits away.

    ``terms`` holds ``term`` and ``df``, the documents that have it. An edit inserts, deletes or
    replaces one code point. Ties go to the more frequent term, then to the first in code-point
    order. Null words and terms are left out.
    """
    asked = words.where("word is not null").select("word").distinct().select("word", F.explode(_word_keys(F.col("word"))).alias("key"))
    known = terms.where("term is not null").select("term", "df", F.explode(_term_keys(F.col("term"))).alias("key"))
    edits = F.levenshtein("word", "term", MAX_EDITS)  # -1 beyond the bound
    near = asked.join(known, "key").select("word", edits.alias("edits"), (-F.col("df")).alias("rarity"), "term").where("edits >= 0")
    best = near.groupBy("word").agg(F.min(F.struct("edits", "rarity", "term")).alias("best"))
    return best.select("word", F.col("best.term").alias("correction"), F.col("best.edits").alias("edits"), (-F.col("best.rarity")).alias("df"))
