"""The article store: a keyed document table maintained from a change feed.

``article_base`` turns the bulk-loaded documents into a keyed table (one row per id);
the other jobs apply the change feed to it or read it the way a document store's
clients do (get by ids, flatten to cells, evolve the schema).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import keyed as K
from kestrel.sources.tables import read_table

KEY = "id"
SEQ = "seq"
DOC_FIELDS = ["title", "content", "price", "view", "tag", "date"]  # fields the change feed carries
ALL_FIELDS = ["author", "title", "content", "price", "view", "tag", "date", "related"]
CHANGE_OPS = ["index", "update", "upsert", "delete"]
DEFAULT_CUTOFF = dt.datetime(2023, 7, 1, tzinfo=dt.timezone.utc)
DECIMAL_INT = r"^[+-]?[0-9]+$"
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def integer_text(col: str):
    """A text column read as a decimal integer, else null."""
    return F.when(F.col(col).rlike(DECIMAL_INT), F.col(col).try_cast("long"))


def number_text(col: str):
    """A text column read as a decimal number, else null."""
    return F.when(F.trim(F.col(col)).rlike(DECIMAL_NUMBER), F.trim(F.col(col)).try_cast("double"))


def article_base(articles: DataFrame) -> DataFrame:
    """One row per non-null id with ``version`` 1.

    Exact repeats collapse; among different rows of one id the one with the latest date
    (null dates oldest), then the greatest content, is kept; remaining ties go to the
    greatest author, title, price, view and tag in that order (nulls smallest).
    """
    with_id = articles.filter(F.col(KEY).isNotNull())
    latest = K.latest_per_key(with_id, KEY, ["date", "content"], ALL_FIELDS)
    return latest.withColumn("version", F.lit(1).cast("long"))


def valid_changes(changes: DataFrame, ops: list[str] | None = None) -> DataFrame:
    """Change rows with a known operation (exact text) and a non-null id."""
    return changes.filter(F.col("op").isin(ops or CHANGE_OPS) & F.col(KEY).isNotNull())


def change_rejects(changes: DataFrame) -> DataFrame:
    """Change rows that are not applied, with the reason."""
    reason = F.when(~F.col("op").isin(CHANGE_OPS), "unknown_op").when(F.col(KEY).isNull(), "null_id")
    return changes.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def article_upsert(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Whole-row replacement by ``index`` changes; the version counts the replacements."""
    idx = valid_changes(changes, ["index"])
    return K.upsert(base, idx, KEY, SEQ, DOC_FIELDS)


def article_patch(base: DataFrame, changes: DataFrame, upsert: bool = False) -> DataFrame:
    """Supplied fields of ``update`` changes overwrite; ``upsert`` also inserts unknown ids."""
    upd = valid_changes(changes, ["update"])
    return K.patch(base, upd, KEY, SEQ, DOC_FIELDS, insert_missing=upsert)


def article_apply_changes(base: DataFrame, changes: DataFrame) -> DataFrame:
    """The whole mixed change feed applied in sequence order."""
    return K.apply_changes(base, valid_changes(changes), KEY, SEQ, DOC_FIELDS)


def article_delete_keys(base: DataFrame, changes: DataFrame) -> DataFrame:
    deleted = changes.filter(F.col("op") == "delete").select(KEY)
    return K.delete_keys(base, deleted, KEY).select(KEY, "title", "date")


def article_delete_where(base: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Articles not dated before ``cutoff``; undated articles are kept."""
    return K.delete_where(base, F.col("date") < F.lit(cutoff)).select(KEY, "title", "date")


def article_view_bump(base: DataFrame, tag_value: str = "spark") -> DataFrame:
    """``view + 1`` for articles whose space-separated tags include ``tag_value``."""
    tagged = F.array_contains(F.split(F.col("tag"), " ", -1), tag_value)
    bumped = (integer_text("view") + 1).cast("string")
    return K.update_where(base, tagged & integer_text("view").isNotNull(), {"view": bumped}).select(KEY, "tag", "view")


def article_get(base: DataFrame, ids: DataFrame) -> DataFrame:
    return K.get_keys(base, ids.filter(F.col(KEY).isNotNull()).distinct(), KEY).select(
        KEY, "author", "title", "price", "date"
    )


def article_cells(base: DataFrame) -> DataFrame:
    return K.cells(base, KEY, ["author", "title", "content", "price", "view", "tag"])


def article_table_evolve(base: DataFrame, drop: tuple[str, ...] = ("tag",)) -> DataFrame:
    """Add the ``stats`` column group (numeric view and price) and drop ``drop``."""
    evolved = base.withColumns({"view_count": integer_text("view"), "price_num": number_text("price")})
    return evolved.drop(*drop).select(KEY, "title", "price", "view", "date", "view_count", "price_num")


def article_bulk_load(articles: DataFrame) -> DataFrame:
    """Documents ready to load: exact repeats once, missing ids assigned from content.

    A generated id is a hash of the document, so loading the same input again produces
    the same ids and adds nothing; the ``auto-`` prefix keeps it apart from given ids.
    """
    cols = [KEY, "author", "title", "content", "price", "view", "tag", "date"]
    docs = articles.distinct()
    fingerprint = F.sha2(F.to_json(F.struct(*[c for c in docs.columns if c != KEY])), 256)
    return docs.withColumn(KEY, F.coalesce(F.col(KEY), F.concat(F.lit("auto-"), fingerprint))).select(*cols)


def load_into_table(spark: SparkSession, docs: DataFrame, table: str) -> dict[str, int]:
    """Append documents whose id is not in ``table`` yet; returns how many, and how many of them got a generated id."""
    if not spark.catalog.tableExists(table):
        docs.limit(0).write.format("parquet").saveAsTable(table)
    counts = Observation()
    fresh = docs.join(spark.table(table).select(KEY), KEY, "left_anti").select(docs.columns)
    fresh.observe(counts, F.count(F.lit(1)).alias("rows"), F.count_if(F.col(KEY).startswith("auto-")).alias("generated_ids")).write.mode(
        "append").insertInto(table)
    return counts.get


# ----- jobs over a folder of raw tables -----------------------------------------------------

def _base(spark: SparkSession, tables_dir: str) -> DataFrame:
    return article_base(read_table(spark, tables_dir, "articles"))


def _changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "article_changes")


def article_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return article_upsert(_base(spark, tables_dir), _changes(spark, tables_dir))


def article_patch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return article_patch(_base(spark, tables_dir), _changes(spark, tables_dir))


def article_apply_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return article_apply_changes(_base(spark, tables_dir), _changes(spark, tables_dir))


def article_delete_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return article_delete_keys(_base(spark, tables_dir), _changes(spark, tables_dir))


def article_delete_where_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return article_delete_where(_base(spark, tables_dir))


def article_view_bump_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return article_view_bump(_base(spark, tables_dir))


def article_get_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return article_get(_base(spark, tables_dir), _changes(spark, tables_dir).select(KEY))


def article_cells_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return article_cells(_base(spark, tables_dir))


def article_table_evolve_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return article_table_evolve(_base(spark, tables_dir))


def article_bulk_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return article_bulk_load(read_table(spark, tables_dir, "articles"))


# ----- reference SQL (DuckDB dialect) for the tests -------------------------------------------

BASE_CTE = r"""
base AS (
  SELECT id, author, title, content, price, view, tag, date, related, CAST(1 AS BIGINT) AS version FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY date DESC NULLS LAST, content DESC, author DESC NULLS LAST,
      title DESC NULLS LAST, price DESC NULLS LAST, view DESC NULLS LAST, tag DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM articles) WHERE id IS NOT NULL) WHERE rn = 1)"""

ARTICLE_UPSERT_SQL = "WITH " + BASE_CTE + r""",
idx AS (SELECT * FROM article_changes WHERE op = 'index' AND id IS NOT NULL),
last AS (
  SELECT l.*, c.n FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn FROM idx) l
  JOIN (SELECT id, count(*) AS n FROM idx GROUP BY id) c ON l.id = c.id WHERE l.rn = 1)
SELECT coalesce(l.id, b.id) AS id,
  CASE WHEN l.id IS NOT NULL THEN l.title ELSE b.title END AS title,
  CASE WHEN l.id IS NOT NULL THEN l.content ELSE b.content END AS content,
  CASE WHEN l.id IS NOT NULL THEN l.price ELSE b.price END AS price,
  CASE WHEN l.id IS NOT NULL THEN l.view ELSE b.view END AS view,
  CASE WHEN l.id IS NOT NULL THEN l.tag ELSE b.tag END AS tag,
  CASE WHEN l.id IS NOT NULL THEN l.date ELSE b.date END AS date,
  coalesce(b.version, 0) + coalesce(l.n, 0) AS version
FROM base b FULL OUTER JOIN last l ON b.id = l.id"""

ARTICLE_PATCH_SQL = "WITH " + BASE_CTE + r""",
p AS (
  SELECT id,
    arg_max(title, seq) FILTER (WHERE title IS NOT NULL) AS title,
    arg_max(content, seq) FILTER (WHERE content IS NOT NULL) AS content,
    arg_max(price, seq) FILTER (WHERE price IS NOT NULL) AS price,
    arg_max(view, seq) FILTER (WHERE view IS NOT NULL) AS view,
    arg_max(tag, seq) FILTER (WHERE tag IS NOT NULL) AS tag,
    arg_max(date, seq) FILTER (WHERE date IS NOT NULL) AS date
  FROM article_changes WHERE op = 'update' AND id IS NOT NULL GROUP BY id)
SELECT b.id, coalesce(p.title, b.title) AS title, coalesce(p.content, b.content) AS content,
  coalesce(p.price, b.price) AS price, coalesce(p.view, b.view) AS view, coalesce(p.tag, b.tag) AS tag,
  coalesce(p.date, b.date) AS date
FROM base b LEFT JOIN p ON b.id = p.id"""

ARTICLE_DELETE_KEYS_SQL = "WITH " + BASE_CTE + r"""
SELECT id, title, date FROM base
WHERE id NOT IN (SELECT id FROM article_changes WHERE op = 'delete' AND id IS NOT NULL)"""

ARTICLE_DELETE_WHERE_SQL = "WITH " + BASE_CTE + r"""
SELECT id, title, date FROM base WHERE NOT coalesce(date < TIMESTAMPTZ '2023-07-01 00:00:00+00', false)"""

ARTICLE_GET_SQL = "WITH " + BASE_CTE + r"""
SELECT id, author, title, price, date FROM base
WHERE id IN (SELECT id FROM article_changes WHERE id IS NOT NULL)"""

ARTICLE_CELLS_SQL = "WITH " + BASE_CTE + r"""
SELECT id, 'author' AS field, author AS value FROM base WHERE author IS NOT NULL
UNION ALL SELECT id, 'title', title FROM base WHERE title IS NOT NULL
UNION ALL SELECT id, 'content', content FROM base WHERE content IS NOT NULL
UNION ALL SELECT id, 'price', price FROM base WHERE price IS NOT NULL
UNION ALL SELECT id, 'view', view FROM base WHERE view IS NOT NULL
UNION ALL SELECT id, 'tag', tag FROM base WHERE tag IS NOT NULL"""

ARTICLE_TABLE_EVOLVE_SQL = "WITH " + BASE_CTE + r"""
SELECT id, title, price, view, date,
  CASE WHEN regexp_full_match(view, '[+-]?[0-9]+') THEN TRY_CAST(view AS BIGINT) END AS view_count,
  CASE WHEN regexp_full_match(trim(price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(price) AS DOUBLE) END AS price_num
FROM base"""

ARTICLE_VIEW_BUMP_SQL = "WITH " + BASE_CTE + r"""
SELECT id, tag,
  CASE WHEN list_contains(string_split(tag, ' '), 'spark') AND regexp_full_match(view, '[+-]?[0-9]+')
            AND TRY_CAST(view AS BIGINT) IS NOT NULL
       THEN CAST(TRY_CAST(view AS BIGINT) + 1 AS VARCHAR) ELSE view END AS view
FROM base"""


def article_change_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change-feed rows that are not applied (unknown operation or missing id), with the reason."""
    return change_rejects(_changes(spark, tables_dir)).select("seq", "op", KEY, "reason")

ARTICLE_CHANGE_REJECTS_SQL = """
SELECT seq, op, id, CASE WHEN op NOT IN ('index', 'update', 'upsert', 'delete') THEN 'unknown_op' ELSE 'null_id' END AS reason
FROM article_changes WHERE op NOT IN ('index', 'update', 'upsert', 'delete') OR id IS NULL
"""
