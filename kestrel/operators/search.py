"""Ranked and boolean document search as Spark jobs over a postings table.

A corpus is a DataFrame with an ``id`` column and text or keyword fields. Indexing
builds a postings table ``(field, term, id, tf, positions, dl, df)``; every query object
below turns a corpus plus its postings into a DataFrame ``(id, score)``:

* scored queries (``Match``, ``MultiMatch``, ``CommonTerms``) sum BM25 contributions of
  the query terms found by joining the (broadcast) query terms with the postings;
* predicate queries score 1.0;
* compound queries (``Bool``, ``DisMax``, ``Boosting``, ``ConstantScore``,
  ``FunctionScore``) combine the results of sub-queries with one ``groupBy(id)``.

Positional queries keep each term's positions as an array per document and test them
with higher-order functions, so no query ever pairs up individual positions by a join.

BM25: ``ln(1 + (N - df + 0.5) / (df + 0.5)) * tf * (k1 + 1) / (tf + k1 * (1 - b + b * dl / avgdl))``
with ``N`` the corpus size and ``avgdl`` the mean field length over all corpus documents.
"""

from __future__ import annotations

import datetime as dt
import os
import re
from collections.abc import Callable
from dataclasses import dataclass, field as dc_field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.tokens import WORD_CHAR, standard_tokens, tokenize
from kestrel.operators.sizing import broadcast_if_small

K1 = 1.2
B = 0.75
SCORE_DECIMALS = 6


# ---------------------------------------------------------------------------------------
# Indexing
# ---------------------------------------------------------------------------------------

def field_tokens(corpus: DataFrame, fields: list[str], mode: str = "standard", fold: bool = False) -> DataFrame:
    """``(field, id, position, term)`` for every token occurrence of ``fields``."""
    parts = None
    for f in fields:
        part = corpus.select(
            F.lit(f).alias("field"), "id", F.posexplode(tokenize(F.col(f), mode, fold)).alias("position", "term")
        )
        parts = part if parts is None else parts.unionByName(part)
    return parts


def build_postings(corpus: DataFrame, fields: list[str]) -> DataFrame:
    """Postings of ``fields``: one row per (field, term, id) with tf, positions, dl and df.

    Tokens are grouped per (field, term, id) right where the document sits: when the
    corpus is already partitioned by id (a keyed table is), no token is shuffled. That
    per-document table is kept and both statistics derive from it: field lengths by a window
    over the id (same partitioning, no shuffle) and document frequencies by term. The frequency join
    broadcasts the vocabulary when it is provably small and otherwise shuffles, with
    adaptive skew handling splitting very common terms.
    """
    toks = field_tokens(corpus, fields)
    per_doc = toks.groupBy("field", "term", "id").agg(
        F.count("*").cast("int").alias("tf"), F.sort_array(F.collect_list(F.col("position").cast("int"))).alias("positions")
    )
    length = F.sum("tf").over(Window.partitionBy("field", "id")).cast("int")
    dfs = per_doc.groupBy("field", "term").agg(F.count("*").alias("df"))
    small_dfs, _ = broadcast_if_small(dfs, 2_000_000)
    return per_doc.where("id is not null").withColumn("dl", length).join(small_dfs, ["field", "term"]).select(
        "field", "term", "id", "tf", "positions", "dl", "df"
    )


def write_postings(postings: DataFrame, path: str) -> None:
    """Store postings range-partitioned and sorted by (field, term) for term lookups.

    The ranges go on within a term, so the postings of a very common one are dealt over several tasks.
    """
    postings.repartitionByRange("field", "term", "id").sortWithinPartitions("field", "term", "id").write.mode(
        "overwrite"
    ).parquet(path)


@dataclass
class Index:
    """A corpus with its postings and per-field statistics.

    Without stored postings a query reads the corpus itself: each document's tokens are an
    array within its row, so looking for a few terms is a projection and shuffles nothing.
    An index over stored postings reads only the rows of the terms instead.
    """

    corpus: DataFrame
    fields: list[str]
    keyword_fields: list[str] = dc_field(default_factory=lambda: ["id", "author"])
    stored: DataFrame | None = None
    _postings: dict = dc_field(default_factory=dict)
    _stats: dict = dc_field(default_factory=dict)

    @property
    def spark(self) -> SparkSession:
        return self.corpus.sparkSession

    def postings_for(self, field: str) -> DataFrame:
        """Postings rows of one analysed field."""
        if field not in self._postings:
            if self.stored is not None:
                self._postings[field] = self.stored.filter(F.col("field") == field)
            else:
                self._postings[field] = build_postings(self.corpus, [field])
        return self._postings[field]

    @property
    def postings(self) -> DataFrame:
        """Postings of every analysed field."""
        out = None
        for f in self.fields:
            out = self.postings_for(f) if out is None else out.unionByName(self.postings_for(f))
        return out

    def field_stats(self, field: str) -> tuple[int, float]:
        """``(N, avgdl)`` of a field; ``N`` counts all corpus documents, empty fields as length 0."""
        if field not in self._stats:
            n = self._docs()
            total = self.corpus.agg(F.sum(F.size(standard_tokens(F.col(field))))).first()[0] or 0
            self._stats[field] = (n, total / n if n else 0.0)
        return self._stats[field]

    def having(self, field: str, wanted: Callable[[Column], Column]) -> DataFrame:
        """Ids of the documents with a term of ``field`` for which ``wanted`` holds."""
        if self.stored is not None:
            return self.postings_for(field).filter(wanted(F.col("term"))).select("id").distinct()
        return self.corpus.filter(F.exists(standard_tokens(F.col(field)), wanted)).select("id")

    def occurrences(self, field: str, wanted: Callable[[Column], Column]) -> DataFrame:
        """``(id, term, tf, positions, dl)`` of the terms of ``field`` for which ``wanted`` holds."""
        if self.stored is not None:
            return self.postings_for(field).filter(wanted(F.col("term"))).select("id", "term", "tf", "positions", "dl")
        docs = self.corpus.select("id", standard_tokens(F.col(field)).alias("tokens"))
        found = docs.select("id", "tokens", F.explode(F.array_distinct(F.filter("tokens", wanted))).alias("term"))
        places = F.filter(F.sequence(F.lit(0), F.size("tokens") - 1), lambda i: F.get("tokens", i) == F.col("term"))
        return found.select("id", "term", places.alias("positions"), F.size("tokens").alias("dl")).select(
            "id", "term", F.size("positions").alias("tf"), "positions", "dl")

    def document_frequencies(self, field: str, terms: list[str]) -> dict[str, int]:
        """How many documents have each of a few ``terms``; the field's statistics come from the same pass."""
        if self.stored is not None:
            rows = self.postings_for(field).filter(F.col("term").isin(terms)).select("term", "df").distinct().collect()
            return {r["term"]: r["df"] for r in rows}
        docs = self.corpus.select(standard_tokens(F.col(field)).alias("tokens"))
        n, total, *counts = docs.agg(
            F.count("*"), F.sum(F.size("tokens")), *[F.count_if(F.array_contains("tokens", t)) for t in terms]).first()
        self._stats[field] = (n, (total or 0) / n if n else 0.0)
        return dict(zip(terms, counts))

    def vocabulary(self, field: str) -> DataFrame:
        """``(term, df)`` of every term of ``field``."""
        if self.stored is not None:
            return self.postings_for(field).select("term", "df").distinct()
        terms = self.corpus.select(F.explode(F.array_distinct(standard_tokens(F.col(field)))).alias("term"))
        return terms.groupBy("term").agg(F.count("*").alias("df"))

    def _docs(self) -> int:
        if "_n" not in self._stats:
            self._stats["_n"] = self.corpus.count()
        return self._stats["_n"]

    def stats(self) -> dict[str, tuple[int, float]]:
        return {f: self.field_stats(f) for f in self.fields}

    def field_stats_table(self) -> DataFrame:
        """Per-field document count and average length, as stored beside the postings."""
        rows = [(f, n, avg) for f, (n, avg) in self.stats().items()]
        return self.spark.createDataFrame(rows, "field string, docs long, avgdl double")

    def query_terms(self, text: str) -> list[str]:
        """Distinct standard tokens of a query text, tokenised by the same JVM expression."""
        df = self.spark.createDataFrame([(text,)], "q string").select(F.explode(standard_tokens(F.col("q"))).alias("t"))
        return sorted({r["t"] for r in df.collect()})


# Characters of text that one task turns into postings, which take many times their memory.
TASK_CHARS = 4 << 20


def _dealt(corpus: DataFrame, fields: list[str]) -> DataFrame:
    """``corpus`` dealt by id over tasks of at most about ``TASK_CHARS`` characters each."""
    chars = corpus.agg(F.sum(F.length(F.concat_ws(" ", *fields)))).first()[0] or 0
    return corpus.repartition(chars // TASK_CHARS + 1, "id")


def write_index(ix: Index, path: str) -> None:
    """Store the postings (sorted by field and term) and the per-field statistics.

    Postings of a corpus are made in as many tasks as its texts need, however large it is.
    """
    postings = ix.postings if ix.stored is not None else Index(_dealt(ix.corpus, ix.fields), ix.fields).postings
    write_postings(postings, os.path.join(path, "postings"))
    ix.field_stats_table().write.mode("overwrite").parquet(os.path.join(path, "field_stats"))


def load_index(spark: SparkSession, corpus: DataFrame, path: str) -> Index:
    """An index over stored postings: term filters reach the Parquet scan, so a query reads
    only the row groups of its terms instead of rebuilding the postings."""
    postings = spark.read.parquet(os.path.join(path, "postings"))
    rows = spark.read.parquet(os.path.join(path, "field_stats")).collect()
    stats = {r["field"]: (r["docs"], r["avgdl"]) for r in rows}
    return Index(corpus, sorted(stats), stored=postings, _stats=stats)


def make_index(corpus: DataFrame, fields: list[str]) -> Index:
    """Index ``fields`` of ``corpus`` (postings are built lazily, per field)."""
    return Index(corpus, fields)


# ---------------------------------------------------------------------------------------
# Query objects
# ---------------------------------------------------------------------------------------

class Query:
    scored = False
    ranked = False  # whether the search returns its best hits only, numbered

    def run(self, ix: Index) -> DataFrame:  # (id, score)
        raise NotImplementedError

    def condition(self, ix: Index) -> Column | None:
        """What a corpus row must fulfil, if that is all the search needs; many such searches can share a scan."""
        return None


class RowQuery(Query):
    """A search that a document's own row decides; it scores 1.0."""

    def run(self, ix: Index) -> DataFrame:
        return _ids(ix.corpus.filter(self.condition(ix)))


class TermQuery(RowQuery):
    """A search for one term (text fields) or a whole value (other fields) that is ``wanted``.

    Over stored postings a text field is searched there and not by scanning the corpus.
    """

    def wanted(self, term: Column) -> Column:
        raise NotImplementedError

    def condition(self, ix: Index) -> Column | None:
        if self.field not in ix.fields:
            return self.wanted(F.col(self.field))
        return F.exists(standard_tokens(F.col(self.field)), self.wanted) if ix.stored is None else None

    def run(self, ix: Index) -> DataFrame:
        return _ids(ix.having(self.field, self.wanted)) if self.field in ix.fields else super().run(ix)


def _ids(df: DataFrame, score: float = 1.0) -> DataFrame:
    return df.select("id").distinct().select("id", F.lit(float(score)).alias("score"))



def bm25_parts(ix: Index, field: str, terms: list[str]) -> DataFrame:
    """``(id, field, term, tf, df, dl, idf, part)`` of the query terms found in ``field``."""
    if not terms:
        return ix.spark.createDataFrame(
            [], "id string, field string, term string, tf int, df long, dl int, idf double, part double")
    df = ix.document_frequencies(field, terms)
    n, avgdl = ix.field_stats(field)
    # A literal IN list (query terms are few) reaches the Parquet scan of a stored index,
    # where postings sorted by term let whole row groups be skipped.
    by_term = F.create_map(*[F.lit(x) for t in terms for x in (t, df.get(t, 0))])
    hits = ix.occurrences(field, lambda t: t.isin(terms)).withColumns(
        {"field": F.lit(field), "df": by_term[F.col("term")].cast("long")})
    idf = F.log(F.lit(1.0) + (F.lit(float(n)) - F.col("df") + 0.5) / (F.col("df") + 0.5))
    norm = F.lit(K1) * (F.lit(1 - B) + F.lit(B) * F.col("dl") / F.lit(avgdl if avgdl else 1.0))
    part = F.col("idf") * F.col("tf") * (K1 + 1) / (F.col("tf") + norm)
    return hits.select("id", "field", "term", "tf", "df", "dl", idf.alias("idf")).withColumn("part", part)


def bm25(ix: Index, field: str, terms: list[str]) -> DataFrame:
    return bm25_parts(ix, field, terms).groupBy("id").agg(F.sum("part").alias("score"))


def top_k(scored: DataFrame, k: int, offset: int = 0) -> DataFrame:
    """Rank by score rounded to 6 decimals (descending), then id; keep ranks offset+1..offset+k.

    ``orderBy().limit()`` keeps at most offset+k rows per partition before the final
    merge, so ranking a large result set never sorts it in one task.
    """
    order = [F.round("score", SCORE_DECIMALS).desc(), F.col("id").asc()]
    head = scored.orderBy(*order).limit(offset + k)
    ranked = head.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.filter(F.col("rank") > offset).select("rank", "id", "score")


@dataclass
class Match(Query):
    """Relevance search: any standard token of ``text`` in ``field``, BM25-scored."""

    field: str
    text: str
    scored = True
    ranked = True

    def run(self, ix: Index) -> DataFrame:
        return bm25(ix, self.field, ix.query_terms(self.text))


@dataclass
class MultiMatch(Query):
    """Best weighted field score plus ``tie`` times the other fields' scores."""

    text: str
    weights: dict[str, float] = dc_field(default_factory=lambda: {"title": 2.0, "content": 1.0, "tag": 1.0})
    tie: float = 0.0
    scored = True
    ranked = True

    def run(self, ix: Index) -> DataFrame:
        if not 0.0 <= self.tie <= 1.0:
            raise ValueError("tie must lie in [0, 1]")
        terms = ix.query_terms(self.text)
        parts = None
        for f, w in self.weights.items():
            p = bm25(ix, f, terms).select("id", (F.col("score") * w).alias("s"))
            parts = p if parts is None else parts.unionByName(p)
        agg = parts.groupBy("id").agg(F.max("s").alias("mx"), F.sum("s").alias("sm"))
        return agg.select("id", (F.col("mx") + F.lit(self.tie) * (F.col("sm") - F.col("mx"))).alias("score"))


@dataclass
class CommonTerms(Query):
    """Rare terms select documents, frequent ones only add score; no rare term: all required."""

    field: str
    text: str
    cutoff: float = 0.001
    scored = True
    ranked = True

    def run(self, ix: Index) -> DataFrame:
        terms = ix.query_terms(self.text)
        n, _ = ix.field_stats(self.field)
        parts = bm25_parts(ix, self.field, terms)
        rare = F.col("df") / F.lit(float(n)) <= F.lit(self.cutoff)
        per_doc = parts.groupBy("id").agg(
            F.sum("part").alias("score"), F.max(rare.cast("int")).alias("has_rare"), F.count("*").alias("n_terms")
        )
        found = [df for df in ix.document_frequencies(self.field, terms).values() if df] if terms else []
        any_rare = any(df / n <= self.cutoff for df in found)
        if any_rare:
            return per_doc.filter(F.col("has_rare") == 1).select("id", "score")
        return per_doc.filter(F.col("n_terms") == len(terms)).select("id", "score")


@dataclass
class Term(TermQuery):
    """Exact term: keyword fields by value, text fields by standard token (query not tokenised)."""

    field: str
    value: str

    def wanted(self, term: Column) -> Column:
        return term == self.value


@dataclass
class Terms(TermQuery):
    field: str
    values: list[str]

    def wanted(self, term: Column) -> Column:
        return term.isin(self.values)


@dataclass
class Range(RowQuery):
    """Numeric (text parsed as a decimal number) or date bounds, each open or closed."""

    field: str
    lo: object = None
    hi: object = None
    include_lo: bool = True
    include_hi: bool = True

    def condition(self, ix: Index) -> Column:
        if self.field == "date":
            value = F.col("date")
            lo, hi = (F.lit(self.lo) if self.lo is not None else None), (F.lit(self.hi) if self.hi is not None else None)
        else:
            txt = F.trim(F.col(self.field))
            value = F.when(txt.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), txt.try_cast("double"))
            lo = F.lit(float(self.lo)) if self.lo is not None else None
            hi = F.lit(float(self.hi)) if self.hi is not None else None
        cond = value.isNotNull()
        if lo is not None:
            cond = cond & ((value >= lo) if self.include_lo else (value > lo))
        if hi is not None:
            cond = cond & ((value <= hi) if self.include_hi else (value < hi))
        return cond


@dataclass
class Exists(TermQuery):
    """Field present: not null; text fields need a token; arrays need an element."""

    field: str

    def wanted(self, term: Column) -> Column:
        return term.isNotNull()

    def condition(self, ix: Index) -> Column | None:
        is_array = dict(ix.corpus.dtypes)[self.field].startswith("array")
        return F.size(F.col(self.field)) > 0 if is_array else super().condition(ix)


@dataclass
class Prefix(TermQuery):
    """A token (text field) or the whole value (keyword field) starts with ``prefix``."""

    field: str
    prefix: str
    first: bool = False

    def wanted(self, term: Column) -> Column:
        return term.startswith(self.prefix)

    def condition(self, ix: Index) -> Column | None:
        return None if self.first else super().condition(ix)

    def run(self, ix: Index) -> DataFrame:
        return Prefix(self.field, self.prefix).run(ix).orderBy("id").limit(1) if self.first else super().run(ix)


def wildcard_regex(pattern: str) -> str:
    """``*`` any run, ``?`` one code point, everything else literal; anchored."""
    out = []
    for ch in pattern:
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        else:
            out.append(re.escape(ch) if not ch.isalnum() else ch)
    return "(?s)^" + "".join(out) + "$"


@dataclass
class Wildcard(TermQuery):
    field: str
    pattern: str

    def wanted(self, term: Column) -> Column:
        return term.rlike(wildcard_regex(self.pattern))


@dataclass
class Regexp(TermQuery):
    """The whole term (or keyword value) matches ``regex``; an invalid regex raises."""

    field: str
    regex: str

    def wanted(self, term: Column) -> Column:
        return term.rlike("^(?:" + self.regex + ")$")

    def _check(self, ix: Index) -> None:
        ix.spark.range(1).select(self.wanted(F.lit(""))).collect()  # fail fast on a bad pattern

    def condition(self, ix: Index) -> Column | None:
        self._check(ix)
        return super().condition(ix)

    def run(self, ix: Index) -> DataFrame:
        self._check(ix)
        return super().run(ix)


@dataclass
class Fuzzy(Query):
    """Terms within ``edits`` insertions, deletions or substitutions of ``term``."""

    field: str
    term: str
    edits: int = 2
    prefix_length: int = 0
    max_expansions: int = 50

    def run(self, ix: Index) -> DataFrame:
        term = self.term.lower()
        cand = ix.vocabulary(self.field).withColumn("dist", F.levenshtein(F.col("term"), F.lit(term)))
        cand = cand.filter(F.col("dist") <= self.edits)
        if self.prefix_length > 0:
            cand = cand.filter(F.substring("term", 1, self.prefix_length) == term[: self.prefix_length])
        kept = cand.orderBy(F.asc("dist"), F.desc("df"), F.asc("term")).limit(self.max_expansions).select("term")
        terms = [r["term"] for r in kept.collect()]  # at most max_expansions
        return _ids(ix.having(self.field, lambda t: t.isin(terms)))


@dataclass
class MatchAll(RowQuery):
    tag: str | None = None

    def condition(self, ix: Index) -> Column | None:
        return F.lit(True) if self.tag is None else Term("tag", self.tag.lower()).condition(ix)

    def run(self, ix: Index) -> DataFrame:
        return super().run(ix) if self.tag is None else Term("tag", self.tag.lower()).run(ix)


@dataclass
class Nested(RowQuery):
    """One element of an array of structs satisfies the whole predicate; scores 1.0."""

    path: str
    name_value: str
    min_weight: int = 0

    def condition(self, ix: Index) -> Column:
        pred = F.exists(
            F.col(self.path),
            lambda e: (e["name_value"] == self.name_value) & e["weight"].isNotNull() & (e["weight"] >= self.min_weight),
        )
        return F.coalesce(pred, F.lit(False))


# ----- positional queries ------------------------------------------------------------------

def _positions_by_term(ix: Index, field: str, terms: list[str], prefix_last: bool = False) -> DataFrame:
    """Per document holding all ``terms``: ``p0..p{m-1}`` position arrays (last may be a prefix)."""
    m = len(terms)
    exact = terms[:-1] if prefix_last else terms
    p = ix.occurrences(field, lambda t: (t.isin(exact) | t.startswith(terms[-1])) if prefix_last else t.isin(exact))
    aggs = [F.max(F.when(F.col("term") == t, F.col("positions"))).alias(f"p{i}") for i, t in enumerate(exact)]
    if prefix_last:
        aggs.append(
            F.array_sort(F.flatten(F.collect_list(F.when(F.col("term").startswith(terms[-1]), F.col("positions"))))).alias(
                f"p{m - 1}"
            )
        )
    per_doc = p.groupBy("id").agg(*aggs)
    for i in range(m):
        per_doc = per_doc.filter(F.col(f"p{i}").isNotNull() & (F.size(f"p{i}") > 0))
    return per_doc


def _later_than(bound: Column):
    """A one-argument predicate ``x > bound`` (a bound default argument would be read by
    ``F.filter`` as the element index)."""
    return lambda x: x > bound


def _greedy_chain(start: Column, arrays: list[str]) -> Column:
    """Smallest position reachable by a strictly increasing chain through ``arrays`` from ``start``."""
    cur = start
    for a in arrays:
        cur = F.array_min(F.filter(F.col(a), _later_than(cur)))
    return cur


@dataclass
class PhrasePrefix(Query):
    """Phrase whose last token is a prefix, with at most ``slop`` positions of gap in total."""

    field: str
    text: str
    slop: int = 0

    def run(self, ix: Index) -> DataFrame:
        toks = _ordered_tokens(ix, self.text)
        if not toks:
            return _ids(ix.corpus.limit(0))
        m = len(toks)
        per_doc = _positions_by_term(ix, self.field, toks, prefix_last=True)
        if m == 1:
            return _ids(per_doc)
        rest = [f"p{i}" for i in range(1, m)]
        ok = F.exists(
            F.col("p0"),
            lambda p1: F.coalesce(_greedy_chain(p1, rest) - p1 - F.lit(m - 1) <= self.slop, F.lit(False)),
        )
        return _ids(per_doc.filter(ok))


def _ordered_tokens(ix: Index, text: str) -> list[str]:
    df = ix.spark.createDataFrame([(text,)], "q string").select(standard_tokens(F.col("q")).alias("t"))
    return list(df.first()["t"] or [])


@dataclass
class SpanFirst(Query):
    field: str
    term: str
    end: int = 3

    def spans(self, ix: Index) -> DataFrame:
        hits = ix.occurrences(self.field, lambda t: t == self.term)
        return hits.select("id", F.col("positions")[0].alias("first_position")).filter(F.col("first_position") < self.end)

    def run(self, ix: Index) -> DataFrame:
        return _ids(self.spans(ix))


@dataclass
class SpanNear(Query):
    """Spans ``[p1, pm + 1)`` of ``terms`` in order with total gaps at most ``slop``."""

    field: str
    terms: list[str]
    slop: int = 1

    def spans(self, ix: Index) -> DataFrame:
        m = len(self.terms)
        if m < 2:
            raise ValueError("span_near needs at least two terms")
        per_doc = _positions_by_term(ix, self.field, self.terms)
        starts = per_doc.select("*", F.explode("p0").alias("start"))
        middle = [f"p{i}" for i in range(1, m - 1)]
        reach = _greedy_chain(F.col("start"), middle) if middle else F.col("start")
        ends = F.filter(
            F.col(f"p{m - 1}"),
            lambda x: (x > reach) & (x - F.col("start") - F.lit(m - 1) <= self.slop),
        )
        return (
            starts.select("id", "start", F.explode(ends).alias("last"))
            .select("id", F.col("start").cast("int").alias("start"), (F.col("last") + 1).cast("int").alias("end"))
            .distinct()
        )

    def run(self, ix: Index) -> DataFrame:
        return _ids(self.spans(ix))


@dataclass
class SpanTerm(Query):
    field: str
    term: str

    def spans(self, ix: Index) -> DataFrame:
        hits = ix.occurrences(self.field, lambda t: t == self.term)
        return hits.select("id", F.explode("positions").alias("start")).select(
            "id", F.col("start").cast("int").alias("start"), (F.col("start") + 1).cast("int").alias("end")
        )

    def run(self, ix: Index) -> DataFrame:
        return _ids(self.spans(ix))


def span_or(ix: Index, spans: list) -> DataFrame:
    out = None
    for s in spans:
        part = s.spans(ix).select("id", "start", "end")
        out = part if out is None else out.unionByName(part)
    return out.distinct()


def span_not(ix: Index, include, exclude) -> DataFrame:
    """Spans of ``include`` overlapping no span of ``exclude`` in the same document."""
    inc = include.spans(ix).select("id", "start", "end").distinct()
    exc = exclude.spans(ix).select("id", F.col("start").alias("x_start"), F.col("end").alias("x_end"))
    cond = (inc["id"] == exc["id"]) & (inc["start"] < exc["x_end"]) & (exc["x_start"] < inc["end"])
    return inc.join(exc, cond, "left_anti")


# ----- compound queries --------------------------------------------------------------------

@dataclass
class Bool(Query):
    """must / should / must_not / filter clauses, each ``(query, boost)`` or a bare query."""

    must: list = dc_field(default_factory=list)
    should: list = dc_field(default_factory=list)
    must_not: list = dc_field(default_factory=list)
    filter: list = dc_field(default_factory=list)
    scored = True

    @staticmethod
    def _clauses(items):
        return [(c, 1.0) if isinstance(c, Query) else (c[0], float(c[1])) for c in items]

    def run(self, ix: Index) -> DataFrame:
        tagged = None
        for kind, items in (("must", self.must), ("should", self.should), ("must_not", self.must_not), ("filter", self.filter)):
            for i, (q, boost) in enumerate(self._clauses(items)):
                part = q.run(ix).select(
                    "id", F.lit(kind).alias("kind"), F.lit(i).alias("clause"), (F.col("score") * boost).alias("s")
                )
                tagged = part if tagged is None else tagged.unionByName(part)
        if not (self.must or self.filter or self.should):  # nothing that a document could match
            return ix.corpus.select("id", F.lit(0.0).alias("score")).limit(0)
        per = tagged.groupBy("id").agg(
            F.count_distinct(F.when(F.col("kind") == "must", F.col("clause"))).alias("n_must"),
            F.count_distinct(F.when(F.col("kind") == "filter", F.col("clause"))).alias("n_filter"),
            F.count_distinct(F.when(F.col("kind") == "should", F.col("clause"))).alias("n_should"),
            F.count_distinct(F.when(F.col("kind") == "must_not", F.col("clause"))).alias("n_not"),
            F.sum(F.when(F.col("kind").isin("must", "should"), F.col("s"))).alias("score"),
        )
        cond = (F.col("n_must") == len(self.must)) & (F.col("n_filter") == len(self.filter)) & (F.col("n_not") == 0)
        if not self.must and not self.filter:
            cond = cond & (F.col("n_should") >= 1)
        return per.filter(cond).select("id", F.coalesce("score", F.lit(0.0)).alias("score"))


@dataclass
class Boosting(Query):
    positive: Query
    negative: Query
    factor: float = 0.5
    scored = True

    def run(self, ix: Index) -> DataFrame:
        if not 0.0 <= self.factor <= 1.0:
            raise ValueError("factor must lie in [0, 1]")
        neg = self.negative.run(ix).select("id", F.lit(True).alias("_neg"))
        pos = self.positive.run(ix)
        return pos.join(neg, "id", "left").select(
            "id", F.when(F.col("_neg"), F.col("score") * self.factor).otherwise(F.col("score")).alias("score")
        )


@dataclass
class ConstantScore(Query):
    query: Query
    boost: float = 1.0

    def run(self, ix: Index) -> DataFrame:
        return _ids(self.query.run(ix), self.boost)


@dataclass
class DisMax(Query):
    queries: list
    tie: float = 0.0
    boost: float = 1.0
    scored = True

    def run(self, ix: Index) -> DataFrame:
        if not 0.0 <= self.tie <= 1.0:
            raise ValueError("tie must lie in [0, 1]")
        parts = None
        for q in self.queries:
            p = q.run(ix).select("id", "score")
            parts = p if parts is None else parts.unionByName(p)
        agg = parts.groupBy("id").agg(F.max("score").alias("mx"), F.sum("score").alias("sm"))
        return agg.select(
            "id", (F.lit(self.boost) * (F.col("mx") + F.lit(self.tie) * (F.col("sm") - F.col("mx")))).alias("score")
        )


def seeded_random(seed: int, key: Column) -> Column:
    """Deterministic pseudo-random number in [0, 1) fixed by ``(seed, key)``."""
    h = F.xxhash64(F.lit(int(seed)), key)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


@dataclass
class FunctionScore(Query):
    """Query score times a filtered seeded random factor and an exponential date decay."""

    query: Query
    seed: int = 42
    origin: dt.datetime = dt.datetime(2024, 1, 30, tzinfo=dt.timezone.utc)
    scale: dt.timedelta = dt.timedelta(days=30)
    random_filter: Query | None = None
    weight: float = 1.0
    scored = True

    def run(self, ix: Index) -> DataFrame:
        base = self.query.run(ix)
        has_date = "date" in ix.corpus.columns
        dates = ix.corpus.select("id", F.col("date") if has_date else F.lit(None).cast("timestamp").alias("date"))
        joined = base.join(dates, "id", "left")
        if self.random_filter is not None:
            flt = self.random_filter.run(ix).select("id", F.lit(True).alias("_rf"))
            joined = joined.join(flt, "id", "left")
            r = F.when(F.col("_rf"), seeded_random(self.seed, F.col("id"))).otherwise(F.lit(1.0))
        else:
            r = seeded_random(self.seed, F.col("id"))
        secs = F.abs(F.unix_micros(F.col("date")) - F.lit(int(self.origin.timestamp() * 1_000_000))) / 1_000_000.0
        decay = F.when(F.col("date").isNull(), F.lit(1.0)).otherwise(
            F.pow(F.lit(0.5), secs / F.lit(self.scale.total_seconds()))
        )
        return joined.select("id", (F.col("score") * r * decay * F.lit(self.weight)).alias("score"))


# ----- result helpers -----------------------------------------------------------------------

def highlight(hits: DataFrame, corpus: DataFrame, field: str, terms: list[str], pre: str = "<em>", post: str = "</em>") -> DataFrame:
    """Wrap every standard token whose lower-cased form is a query term in ``pre``/``post``."""
    text = F.col(field)
    if terms:
        alternation = "|".join(r"\Q" + t + r"\E" for t in sorted(terms, key=len, reverse=True))
        pattern = f"(?iu)(?<!{WORD_CHAR})(?:{alternation})(?!{WORD_CHAR})"
        repl = _java_replacement(pre) + "$0" + _java_replacement(post)
        text = F.regexp_replace(text, pattern, repl)
    return hits.join(corpus.select("id", field), "id", "left").select("rank", "id", text.alias("highlighted"))


def _java_replacement(s: str) -> str:
    return s.replace("\\", "\\\\").replace("$", "\\$")
