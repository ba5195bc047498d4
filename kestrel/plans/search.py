"""Document search jobs over the article store.

The corpus is the keyed article table (one row per id). Text fields ``title``,
``content`` and ``tag`` are analysed into postings; ``id`` and ``author`` are keyword
fields matched whole. Each job takes its query as arguments; the ``*_job`` wrappers
bind the site's standing example queries so the jobs can be run as-is.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.tokens import tokenize
from kestrel.functions.weblog import wall_time_text
from kestrel.operators import search as S
from kestrel.operators.corrections import closest_terms
from kestrel.plans.articles import BASE_CTE as _BASE, article_base
from kestrel.sources.tables import read_table

TEXT_FIELDS = ["title", "content", "tag"]
EXPORT_FIELDS = ["author", "title", "content", "price", "view", "tag", "date"]

# Standing example queries used by the runnable jobs.
EXAMPLE_TEXT = "babaka dorsami zenjin"


def article_index(articles: DataFrame) -> S.Index:
    corpus = article_base(articles)
    return S.make_index(corpus, TEXT_FIELDS)


def article_tokens(corpus: DataFrame, field: str = "content", mode: str = "standard", fold: bool = False) -> DataFrame:
    """``(id, position, term)`` for each token of ``field``."""
    return corpus.select("id", F.posexplode(tokenize(F.col(field), mode, fold)).alias("position", "term")).select(
        "id", F.col("position").cast("int").alias("position"), "term"
    )


def search_match(ix: S.Index, text: str, field: str = "content", k: int = 10) -> DataFrame:
    return S.top_k(S.Match(field, text).run(ix), k)


def search_multi_match(ix: S.Index, text: str, weights: dict | None = None, tie: float = 0.0, k: int = 10) -> DataFrame:
    q = S.MultiMatch(text, weights or {"title": 2.0, "content": 1.0, "tag": 1.0}, tie)
    return S.top_k(q.run(ix), k)


def search_common_terms(ix: S.Index, text: str, field: str = "content", cutoff: float = 0.001, k: int = 10) -> DataFrame:
    return S.top_k(S.CommonTerms(field, text, cutoff).run(ix), k)


def search_free_text(
    ix: S.Index,
    terms: str,
    fields: list[str] | None = None,
    required: list[str] | None = None,
    excluded: list[str] | None = None,
    offset: int = 0,
    size: int = 10,
) -> DataFrame:
    """Site search page: any term, all ``required``, no ``excluded``; one page of ranked hits."""
    fields = fields or TEXT_FIELDS
    required = [t.lower() for t in (required or [])]
    excluded = [t.lower() for t in (excluded or [])]
    score_terms = sorted(set(ix.query_terms(terms)) | set(required))
    parts = None
    for f in fields:
        p = S.bm25(ix, f, score_terms)
        parts = p if parts is None else parts.unionByName(p)
    if parts is None:
        return S.top_k(ix.corpus.select("id", F.lit(0.0).alias("score")).limit(0), size, offset)
    scored = parts.groupBy("id").agg(F.sum("score").alias("score"))
    any_term = S.Bool(should=[S.Terms(f, ix.query_terms(terms)) for f in fields]).run(ix).select("id")
    result = scored.join(any_term, "id", "left_semi")
    for t in required:
        holders = S.Bool(should=[S.Term(f, t) for f in fields]).run(ix).select("id")
        result = result.join(holders, "id", "left_semi")
    if excluded:
        banned = S.Bool(should=[S.Terms(f, excluded) for f in fields]).run(ix).select("id")
        result = result.join(banned, "id", "left_anti")
    return S.top_k(result, size, offset)


def search_highlight(ix: S.Index, text: str, field: str = "content", k: int = 10, pre: str = "<em>", post: str = "</em>") -> DataFrame:
    hits = search_match(ix, text, field, k)
    return S.highlight(hits, ix.corpus, field, ix.query_terms(text), pre, post)


def search_score_breakdown(ix: S.Index, text: str, field: str = "content", k: int = 10) -> DataFrame:
    """Per (hit, term) BM25 contributions; the parts of a hit sum to its score."""
    terms = ix.query_terms(text)
    hits = S.top_k(S.bm25(ix, field, terms), k).select("id")
    # ``hits`` holds at most k rows (a top-k), so broadcasting it is bounded by construction.
    parts = S.bm25_parts(ix, field, terms).join(F.broadcast(hits), "id", "left_semi")
    return parts.select("id", "field", "term", "tf", "df", "dl", "idf", "part")


def search_span_or_not(ix: S.Index, mode: str, include: list, exclude=None) -> DataFrame:
    if mode == "or":
        return S.span_or(ix, include)
    if mode == "not":
        return S.span_not(ix, include[0], exclude)
    raise ValueError("mode must be 'or' or 'not'")


def multi_search(ix: S.Index, queries: list[tuple[str, S.Query]], k: int = 10) -> DataFrame:
    """Every query's result as it is when run alone, tagged by query id.

    Relevance searches return their ``k`` best hits with their ranks, all others every
    match without a rank. Searches that only look at a document's own row are all answered in
    one scan of the corpus, however many they are.
    """
    conditions = {qid: q.condition(ix) for qid, q in queries}
    by_row = {qid: cond for qid, cond in conditions.items() if cond is not None}
    unranked = F.lit(None).cast("int").alias("rank")
    parts = []
    if by_row:
        met = F.array_compact(F.array(*[F.when(cond, F.lit(qid)) for qid, cond in by_row.items()]))
        parts.append(ix.corpus.select(F.explode(met).alias("query_id"), "id", F.lit(1.0).alias("score"), unranked))
    for qid, q in queries:
        if qid not in by_row:
            hits = S.top_k(q.run(ix), k) if q.ranked else q.run(ix).select("id", "score", unranked)
            parts.append(hits.select(F.lit(qid).alias("query_id"), "id", F.col("score").cast("double").alias("score"), "rank"))
    return reduce(DataFrame.unionByName, parts)


def export_matches(ix: S.Index, query: S.Query) -> DataFrame:
    """Every matching document as a JSON object (date as UTC ``yyyy-MM-dd HH:mm:ss``)."""
    ids = query.run(ix).select("id")
    docs = ix.corpus.join(ids, "id", "left_semi")
    fields = [wall_time_text(F.col(c), 0).alias(c) if c == "date" else F.col(c) for c in EXPORT_FIELDS]
    return docs.select("id", F.to_json(F.struct(*fields)).alias("json"))


def write_export(matches: DataFrame, path: str, batch: int = 1000) -> None:
    """JSON lines with at most ``batch`` documents per file."""
    matches.select("json").write.mode("error").option("maxRecordsPerFile", batch).text(path)


def count_rows(ix: S.Index, query: S.Query | None = None, prefix: str | None = None) -> DataFrame:
    docs = ix.corpus
    if query is not None:
        docs = docs.join(query.run(ix).select("id"), "id", "left_semi")
    if prefix is not None:
        docs = docs.filter(F.col("title").startswith(prefix))
    return docs.agg(F.count("*").alias("rows"))


def dictionary_terms(corpus: DataFrame, words: DataFrame, field: str = "content") -> DataFrame:
    """Every occurrence of a dictionary word inside unspaced text, by code-point position.

    Candidate start positions are those whose character begins some dictionary word.
    When every word starts with an ideograph, positions are first narrowed to ideographs
    inside the JVM (a higher-order filter over the text), so plain text costs nothing.
    From each candidate start the substrings of the dictionary's word lengths are cut and
    equi-joined with the (size-checked, broadcast) word table; overlapping matches all count.
    """
    from kestrel.operators.sizing import broadcast_if_small
    from kestrel.plans.text import code_points

    dict_words = words.select("word").filter(F.col("word").isNotNull() & (F.length("word") > 0)).distinct()
    dict_words = dict_words.withColumn("first", code_points(F.col("word"))[0]).withColumn("len", F.size(code_points(F.col("word"))))
    summary = dict_words.agg(
        F.collect_set("len").alias("lengths"), F.min(F.col("first").rlike(r"^\p{IsHan}$").cast("int")).alias("all_han")
    ).first()
    lengths = sorted(summary["lengths"] or [])
    if not lengths:
        return corpus.select("id", F.lit(0).alias("start"), F.lit("").alias("word")).limit(0)
    small_words, _ = broadcast_if_small(dict_words.select("word"), 5_000_000)
    firsts, _ = broadcast_if_small(dict_words.select(F.col("first").alias("c")).distinct(), 5_000_000)
    chars = corpus.select("id", code_points(F.col(field)).alias("cs")).filter(F.size("cs") > 0)
    positions = F.sequence(F.lit(0), F.size("cs") - 1)
    if summary["all_han"] == 1:
        positions = F.filter(positions, lambda i: F.element_at(F.col("cs"), i + 1).rlike(r"^\p{IsHan}$"))
    starts = chars.select("id", "cs", F.explode(positions).alias("start"))
    starts = starts.withColumn("c", F.element_at(F.col("cs"), F.col("start") + 1)).join(firsts, "c", "left_semi")
    grams = starts.select(
        "id", F.col("start").cast("int").alias("start"), "cs", F.explode(F.array(*[F.lit(n) for n in lengths])).alias("len")
    ).filter(F.col("start") + F.col("len") <= F.size("cs"))
    cut = grams.select("id", "start", F.array_join(F.slice("cs", F.col("start") + 1, F.col("len")), "").alias("word"))
    return cut.join(small_words, "word").select("id", "start", "word")


def term_corrections(lines: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``word, lines, correction, edits, df`` for every word of ``lines`` that is no known term.

    The last three are null for words without a term at most two edits away.
    """
    words = lines.select(F.explode(F.array_distinct(tokenize(F.col("line")))).alias("word")).groupBy("word").agg(F.count("*").alias("lines"))
    unknown = words.join(vocabulary.select(F.col("term").alias("word")), "word", "left_anti")
    return unknown.join(closest_terms(unknown, vocabulary), "word", "left")


# ----- jobs over a folder of raw tables -----------------------------------------------------

def _ix(spark: SparkSession, tables_dir: str) -> S.Index:
    return article_index(read_table(spark, tables_dir, "articles"))


def _corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return article_base(read_table(spark, tables_dir, "articles"))


def article_tokens_job(spark, tables_dir):
    return article_tokens(_corpus(spark, tables_dir))


def article_postings_job(spark, tables_dir):
    return _ix(spark, tables_dir).postings


def term_corrections_job(spark, tables_dir):
    return term_corrections(read_table(spark, tables_dir, "text_lines"), _ix(spark, tables_dir).vocabulary("content"))


def search_all_job(spark, tables_dir):
    return S.MatchAll().run(_ix(spark, tables_dir))


def search_term_job(spark, tables_dir):
    return S.Term("tag", "spark").run(_ix(spark, tables_dir))


def search_terms_job(spark, tables_dir):
    return S.Terms("tag", ["spark", "kafka", "hadoop"]).run(_ix(spark, tables_dir))


def search_range_job(spark, tables_dir):
    return S.Range("price", 100, 500).run(_ix(spark, tables_dir))


def search_exists_job(spark, tables_dir):
    return S.Exists("tag").run(_ix(spark, tables_dir))


def search_prefix_job(spark, tables_dir):
    return S.Prefix("title", "bad").run(_ix(spark, tables_dir))


def search_wildcard_job(spark, tables_dir):
    return S.Wildcard("content", "ba?a*").run(_ix(spark, tables_dir))


def search_regexp_job(spark, tables_dir):
    return S.Regexp("content", "dor[a-z]*sa").run(_ix(spark, tables_dir))


def search_fuzzy_job(spark, tables_dir):
    return S.Fuzzy("content", "babaka", edits=2).run(_ix(spark, tables_dir))


def search_match_job(spark, tables_dir):
    return search_match(_ix(spark, tables_dir), EXAMPLE_TEXT)


def search_multi_match_job(spark, tables_dir):
    return search_multi_match(_ix(spark, tables_dir), EXAMPLE_TEXT)


def search_common_terms_job(spark, tables_dir):
    return search_common_terms(_ix(spark, tables_dir), "ba babaka dorsami")


def search_free_text_job(spark, tables_dir):
    return search_free_text(_ix(spark, tables_dir), EXAMPLE_TEXT, required=["ba"], excluded=["baba"])


def search_phrase_prefix_job(spark, tables_dir):
    return S.PhrasePrefix("content", "ba bab").run(_ix(spark, tables_dir))


def search_span_first_job(spark, tables_dir):
    ix = _ix(spark, tables_dir)
    return S.SpanFirst("content", "ba", 3).spans(ix).select("id", "first_position", F.lit(1.0).alias("score"))


def search_span_near_job(spark, tables_dir):
    return S.SpanNear("content", ["ba", "baba"], 1).spans(_ix(spark, tables_dir))


def search_span_or_not_job(spark, tables_dir):
    ix = _ix(spark, tables_dir)
    return search_span_or_not(ix, "not", [S.SpanNear("content", ["ba", "baba"], 1)], S.SpanTerm("content", "babaka"))


def search_bool_job(spark, tables_dir):
    q = S.Bool(
        must=[(S.Match("content", EXAMPLE_TEXT), 1.0)],
        should=[(S.Match("title", EXAMPLE_TEXT), 2.0)],
        must_not=[S.Term("tag", "kafka")],
        filter=[S.Range("view", 1, None)],
    )
    return q.run(_ix(spark, tables_dir))


def search_boosting_job(spark, tables_dir):
    return S.Boosting(S.Match("content", EXAMPLE_TEXT), S.Term("tag", "spark"), 0.5).run(_ix(spark, tables_dir))


def search_constant_score_job(spark, tables_dir):
    return S.ConstantScore(S.Term("tag", "spark"), 1.0).run(_ix(spark, tables_dir))


def search_dis_max_job(spark, tables_dir):
    q = S.DisMax([S.Match("title", EXAMPLE_TEXT), S.Match("content", EXAMPLE_TEXT)])
    return q.run(_ix(spark, tables_dir))


def search_function_score_job(spark, tables_dir):
    q = S.FunctionScore(S.Match("content", EXAMPLE_TEXT), seed=42, random_filter=S.Term("tag", "spark"))
    return q.run(_ix(spark, tables_dir))


def search_nested_job(spark, tables_dir):
    return S.Nested("related", "dadata", 0).run(_ix(spark, tables_dir))


def search_highlight_job(spark, tables_dir):
    return search_highlight(_ix(spark, tables_dir), EXAMPLE_TEXT)


def search_score_breakdown_job(spark, tables_dir):
    return search_score_breakdown(_ix(spark, tables_dir), EXAMPLE_TEXT)


def multi_search_job(spark, tables_dir):
    return multi_search(
        _ix(spark, tables_dir),
        [("match", S.Match("content", EXAMPLE_TEXT)), ("tagged", S.Term("tag", "spark")), ("priced", S.Range("price", 100, 500))],
    )


def export_matches_job(spark, tables_dir):
    return export_matches(_ix(spark, tables_dir), S.Match("content", EXAMPLE_TEXT))


def count_rows_job(spark, tables_dir):
    return count_rows(_ix(spark, tables_dir))


def dictionary_terms_job(spark, tables_dir):
    """Dictionary: the opening two characters of every CJK run in the corpus content."""
    corpus = _corpus(spark, tables_dir)
    runs = corpus.select(F.explode(F.regexp_extract_all(F.col("content"), F.lit(r"\p{IsHan}+"), 0)).alias("run"))
    words = runs.filter(F.length("run") >= 2).select(F.substring("run", 1, 2).alias("word")).distinct()
    return dictionary_terms(corpus, words)


# ----- reference SQL (DuckDB dialect) for the tests -------------------------------------------



_STD = r"regexp_extract_all(lower({col}), '[\p{{L}}\p{{Nd}}]+')"


def _std(col: str) -> str:
    return _STD.format(col=col)


ARTICLE_TOKENS_SQL = "WITH " + _BASE + f"""
SELECT id, CAST(i - 1 AS INTEGER) AS position, {_std('content')}[i] AS term
FROM (SELECT id, content, generate_subscripts({_std('content')}, 1) AS i FROM base WHERE content IS NOT NULL)"""

SEARCH_ALL_SQL = "WITH " + _BASE + "\nSELECT id, 1.0 AS score FROM base"

SEARCH_TERM_SQL = "WITH " + _BASE + f"\nSELECT id, 1.0 AS score FROM base WHERE list_contains({_std('tag')}, 'spark')"

SEARCH_TERMS_SQL = "WITH " + _BASE + f"""
SELECT id, 1.0 AS score FROM base WHERE list_has_any({_std('tag')}, ['spark', 'kafka', 'hadoop'])"""

SEARCH_RANGE_SQL = "WITH " + _BASE + r"""
SELECT id, 1.0 AS score FROM (
  SELECT id, CASE WHEN regexp_full_match(trim(price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                  THEN TRY_CAST(trim(price) AS DOUBLE) END AS p FROM base)
WHERE p >= 100 AND p <= 500"""

SEARCH_EXISTS_SQL = "WITH " + _BASE + f"\nSELECT id, 1.0 AS score FROM base WHERE len({_std('tag')}) > 0"

SEARCH_PREFIX_SQL = "WITH " + _BASE + f"""
SELECT id, 1.0 AS score FROM base WHERE len(list_filter({_std('title')}, lambda t: starts_with(t, 'bad'))) > 0"""

SEARCH_NESTED_SQL = "WITH " + _BASE + """
SELECT id, 1.0 AS score FROM base
WHERE len(list_filter(related, lambda e: e.name_value = 'dadata' AND e.weight IS NOT NULL AND e.weight >= 0)) > 0"""

COUNT_ROWS_SQL = "WITH " + _BASE + "\nSELECT count(*) AS rows FROM base"

SEARCH_MATCH_SQL = "WITH " + _BASE + f""",
toks AS (SELECT id, unnest({_std('content')}) AS term FROM base),
dl AS (SELECT id, count(*) AS dl FROM toks GROUP BY id),
stats AS (SELECT (SELECT count(*) FROM base) AS n, (SELECT sum(dl) FROM dl) / (SELECT count(*) FROM base) AS avgdl),
q AS (SELECT DISTINCT unnest({_std("'" + EXAMPLE_TEXT + "'")}) AS term),
tf AS (SELECT id, term, count(*) AS tf FROM toks WHERE term IN (SELECT term FROM q) GROUP BY id, term),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
scored AS (
  SELECT tf.id, sum(ln(1 + (s.n - df.df + 0.5) / (df.df + 0.5)) * tf.tf * 2.2
                    / (tf.tf + 1.2 * (0.25 + 0.75 * dl.dl / s.avgdl))) AS score
  FROM tf JOIN df USING (term) JOIN dl USING (id) CROSS JOIN stats s GROUP BY tf.id)
SELECT CAST(row_number() OVER (ORDER BY round(score, 6) DESC, id) AS INTEGER) AS rank, id, score
FROM scored ORDER BY round(score, 6) DESC, id LIMIT 10"""

SEARCH_WILDCARD_SQL = "WITH " + _BASE + f"""
SELECT id, 1.0 AS score FROM base WHERE len(list_filter({_std('content')}, lambda t: regexp_full_match(t, 'ba.a.*'))) > 0"""

SEARCH_REGEXP_SQL = "WITH " + _BASE + f"""
SELECT id, 1.0 AS score FROM base WHERE len(list_filter({_std('content')}, lambda t: regexp_full_match(t, 'dor[a-z]*sa'))) > 0"""

SEARCH_CONSTANT_SCORE_SQL = SEARCH_TERM_SQL

SEARCH_SPAN_FIRST_SQL = "WITH " + _BASE + f"""
SELECT id, CAST(list_position({_std('content')}, 'ba') - 1 AS INTEGER) AS first_position, 1.0 AS score
FROM base WHERE list_position({_std('content')}, 'ba') BETWEEN 1 AND 3"""


def _bm25_cte(name: str, field: str, text: str) -> str:
    """CTE ``name(id, score)``: BM25 of the standard tokens of ``text`` over ``field``."""
    return f"""
{name}_toks AS (SELECT id, unnest({_std(field)}) AS term FROM base),
{name}_dl AS (SELECT id, count(*) AS dl FROM {name}_toks GROUP BY id),
{name}_stats AS (SELECT (SELECT count(*) FROM base) AS n, (SELECT coalesce(sum(dl), 0) FROM {name}_dl) / (SELECT count(*) FROM base) AS avgdl),
{name}_q AS (SELECT DISTINCT unnest({_std(_sql_text(text))}) AS term),
{name}_tf AS (SELECT id, term, count(*) AS tf FROM {name}_toks WHERE term IN (SELECT term FROM {name}_q) GROUP BY id, term),
{name}_df AS (SELECT term, count(*) AS df FROM {name}_tf GROUP BY term),
{name} AS (
  SELECT t.id, sum(ln(1 + (s.n - d.df + 0.5) / (d.df + 0.5)) * t.tf * 2.2
                   / (t.tf + 1.2 * (0.25 + 0.75 * l.dl / s.avgdl))) AS score
  FROM {name}_tf t JOIN {name}_df d USING (term) JOIN {name}_dl l USING (id) CROSS JOIN {name}_stats s GROUP BY t.id)"""


def _sql_text(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


_TAG_SPARK = f"SELECT id FROM base WHERE list_contains({_std('tag')}, 'spark')"

SEARCH_BOOSTING_SQL = "WITH " + _BASE + "," + _bm25_cte("m", "content", EXAMPLE_TEXT) + f"""
SELECT id, CASE WHEN id IN ({_TAG_SPARK}) THEN score * 0.5 ELSE score END AS score FROM m"""

SEARCH_DIS_MAX_SQL = (
    "WITH " + _BASE + "," + _bm25_cte("t", "title", EXAMPLE_TEXT) + "," + _bm25_cte("c", "content", EXAMPLE_TEXT)
    + """
SELECT id, max(score) AS score
FROM (SELECT * FROM t UNION ALL SELECT * FROM c) GROUP BY id"""
)

SEARCH_MULTI_MATCH_SQL = (
    "WITH " + _BASE + "," + _bm25_cte("t", "title", EXAMPLE_TEXT) + "," + _bm25_cte("c", "content", EXAMPLE_TEXT)
    + "," + _bm25_cte("g", "tag", EXAMPLE_TEXT)
    + """,
parts AS (SELECT id, 2.0 * score AS s FROM t UNION ALL SELECT id, score FROM c UNION ALL SELECT id, score FROM g),
scored AS (SELECT id, max(s) AS score FROM parts GROUP BY id)
SELECT CAST(row_number() OVER (ORDER BY round(score, 6) DESC, id) AS INTEGER) AS rank, id, score
FROM scored ORDER BY round(score, 6) DESC, id LIMIT 10"""
)

SEARCH_BOOL_SQL = (
    "WITH " + _BASE + "," + _bm25_cte("c", "content", EXAMPLE_TEXT) + "," + _bm25_cte("t", "title", EXAMPLE_TEXT)
    + rf""",
viewed AS (
  SELECT id FROM base
  WHERE CASE WHEN regexp_full_match(trim(view), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(view) AS DOUBLE) END >= 1),
kafka AS (SELECT id FROM base WHERE list_contains({_std('tag')}, 'kafka'))
SELECT c.id, c.score + coalesce(2.0 * t.score, 0) AS score
FROM c LEFT JOIN t ON c.id = t.id
WHERE c.id IN (SELECT id FROM viewed) AND c.id NOT IN (SELECT id FROM kafka)"""
)


def _positions_cte(field: str) -> str:
    """``pos_<field>(id, position, term)``: standard tokens with 0-based positions."""
    return f"""
pos_{field} AS (
  SELECT id, CAST(i - 1 AS INTEGER) AS position, {_std(field)}[i] AS term
  FROM (SELECT id, {field}, generate_subscripts({_std(field)}, 1) AS i FROM base WHERE {field} IS NOT NULL))"""


SEARCH_SCORE_BREAKDOWN_SQL = "WITH " + _BASE + "," + _bm25_cte("m", "content", EXAMPLE_TEXT) + """,
hits AS (SELECT id FROM m ORDER BY round(score, 6) DESC, id LIMIT 10)
SELECT t.id, 'content' AS field, t.term, CAST(t.tf AS INTEGER) AS tf, d.df, CAST(l.dl AS INTEGER) AS dl,
  ln(1 + (s.n - d.df + 0.5) / (d.df + 0.5)) AS idf,
  ln(1 + (s.n - d.df + 0.5) / (d.df + 0.5)) * t.tf * 2.2 / (t.tf + 1.2 * (0.25 + 0.75 * l.dl / s.avgdl)) AS part
FROM m_tf t JOIN m_df d USING (term) JOIN m_dl l USING (id) CROSS JOIN m_stats s
WHERE t.id IN (SELECT id FROM hits)"""

SEARCH_COMMON_TERMS_SQL = "WITH " + _BASE + "," + _bm25_cte("m", "content", "ba babaka dorsami") + """,
qdf AS (SELECT q.term, coalesce(d.df, 0) AS df FROM m_q q LEFT JOIN m_df d USING (term)),
rare AS (SELECT term FROM qdf WHERE df / (SELECT n FROM m_stats) <= 0.001),
held AS (SELECT id, count(*) AS n_terms, count(*) FILTER (WHERE term IN (SELECT term FROM rare)) AS n_rare FROM m_tf GROUP BY id),
matched AS (
  SELECT m.id, m.score FROM m JOIN held h USING (id)
  WHERE CASE WHEN (SELECT count(*) FROM rare) > 0 THEN h.n_rare > 0 ELSE h.n_terms = (SELECT count(*) FROM m_q) END)
SELECT CAST(row_number() OVER (ORDER BY round(score, 6) DESC, id) AS INTEGER) AS rank, id, score
FROM matched ORDER BY round(score, 6) DESC, id LIMIT 10"""

SEARCH_PHRASE_PREFIX_SQL = "WITH " + _BASE + "," + _positions_cte("content") + """
SELECT DISTINCT a.id, 1.0 AS score FROM pos_content a JOIN pos_content b
  ON a.id = b.id AND b.position - a.position = 1
WHERE a.term = 'ba' AND starts_with(b.term, 'bab')"""

_SPAN_NEAR = """
near AS (
  SELECT DISTINCT a.id, a.position AS start, b.position + 1 AS "end" FROM pos_content a JOIN pos_content b
    ON a.id = b.id AND b.position - a.position BETWEEN 1 AND 2
  WHERE a.term = 'ba' AND b.term = 'baba')"""

SEARCH_SPAN_NEAR_SQL = "WITH " + _BASE + "," + _positions_cte("content") + "," + _SPAN_NEAR + """
SELECT id, CAST(start AS INTEGER) AS start, CAST("end" AS INTEGER) AS "end" FROM near"""

SEARCH_SPAN_OR_NOT_SQL = "WITH " + _BASE + "," + _positions_cte("content") + "," + _SPAN_NEAR + """
SELECT id, CAST(start AS INTEGER) AS start, CAST("end" AS INTEGER) AS "end" FROM near n
WHERE NOT EXISTS (
  SELECT 1 FROM pos_content x WHERE x.id = n.id AND x.term = 'babaka' AND n.start < x.position + 1 AND x.position < n."end")"""

SEARCH_FREE_TEXT_SQL = (
    "WITH " + _BASE + "," + _bm25_cte("t", "title", EXAMPLE_TEXT + " ba") + "," + _bm25_cte("c", "content", EXAMPLE_TEXT + " ba")
    + "," + _bm25_cte("g", "tag", EXAMPLE_TEXT + " ba")
    + f""",
toks AS (SELECT id, list_concat(coalesce({_std('title')}, []), coalesce({_std('content')}, []), coalesce({_std('tag')}, [])) AS all_terms FROM base),
scored AS (SELECT id, sum(score) AS score FROM (SELECT * FROM t UNION ALL SELECT * FROM c UNION ALL SELECT * FROM g) GROUP BY id),
matched AS (
  SELECT s.id, s.score FROM scored s JOIN toks k USING (id)
  WHERE list_has_any(k.all_terms, {_std(_sql_text(EXAMPLE_TEXT))}) AND list_contains(k.all_terms, 'ba')
    AND NOT list_contains(k.all_terms, 'baba'))
SELECT CAST(row_number() OVER (ORDER BY round(score, 6) DESC, id) AS INTEGER) AS rank, id, score
FROM matched ORDER BY round(score, 6) DESC, id LIMIT 10"""
)

MULTI_SEARCH_SQL = "WITH " + _BASE + "," + _bm25_cte("m", "content", EXAMPLE_TEXT) + f"""
SELECT * FROM (
  SELECT 'match' AS query_id, id, score, CAST(row_number() OVER (ORDER BY round(score, 6) DESC, id) AS INTEGER) AS rank FROM m)
WHERE rank <= 10
UNION ALL
SELECT 'tagged', id, 1.0, CAST(NULL AS INTEGER) FROM base WHERE list_contains({_std('tag')}, 'spark')
UNION ALL
SELECT 'priced', id, 1.0, CAST(NULL AS INTEGER) FROM (
  SELECT id, CASE WHEN regexp_full_match(trim(price), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
                  THEN TRY_CAST(trim(price) AS DOUBLE) END AS p FROM base) WHERE p >= 100 AND p <= 500"""

ARTICLE_POSTINGS_SQL = (
    "WITH " + _BASE + "," + _positions_cte("title") + "," + _positions_cte("content") + "," + _positions_cte("tag")
    + """,
toks AS (
  SELECT 'title' AS field, * FROM pos_title UNION ALL SELECT 'content', * FROM pos_content UNION ALL SELECT 'tag', * FROM pos_tag),
per_doc AS (SELECT field, term, id, CAST(count(*) AS INTEGER) AS tf, list(position ORDER BY position) AS positions FROM toks GROUP BY ALL),
lengths AS (SELECT field, id, CAST(count(*) AS INTEGER) AS dl FROM toks GROUP BY ALL),
dfs AS (SELECT field, term, count(*) AS df FROM per_doc GROUP BY ALL)
SELECT p.field, p.term, p.id, p.tf, p.positions, l.dl, d.df
FROM per_doc p JOIN lengths l USING (field, id) JOIN dfs d USING (field, term)"""
)

SEARCH_FUZZY_SQL = "WITH " + _BASE + "," + _positions_cte("content") + """,
vocab AS (SELECT term, count(DISTINCT id) AS df FROM pos_content GROUP BY term),
cand AS (SELECT term, df, levenshtein(term, 'babaka') AS dist FROM vocab WHERE levenshtein(term, 'babaka') <= 2),
kept AS (SELECT term FROM cand ORDER BY dist, df DESC, term LIMIT 50)
SELECT DISTINCT id, 1.0 AS score FROM pos_content WHERE term IN (SELECT term FROM kept)"""


EXPORT_MATCHES_SQL = "WITH " + _BASE + "," + _bm25_cte("m", "content", EXAMPLE_TEXT) + """
SELECT id, '{' || concat_ws(',',
    CASE WHEN author IS NOT NULL THEN '"author":' || CAST(to_json(author) AS VARCHAR) END,
    CASE WHEN title IS NOT NULL THEN '"title":' || CAST(to_json(title) AS VARCHAR) END,
    CASE WHEN content IS NOT NULL THEN '"content":' || CAST(to_json(content) AS VARCHAR) END,
    CASE WHEN price IS NOT NULL THEN '"price":' || CAST(to_json(price) AS VARCHAR) END,
    CASE WHEN view IS NOT NULL THEN '"view":' || CAST(to_json(view) AS VARCHAR) END,
    CASE WHEN tag IS NOT NULL THEN '"tag":' || CAST(to_json(tag) AS VARCHAR) END,
    CASE WHEN date IS NOT NULL THEN '"date":"' || strftime(timezone('UTC', date), '%Y-%m-%d %H:%M:%S') || '"' END) || '}' AS json
FROM base WHERE id IN (SELECT id FROM m)"""
