"""Facet aggregations over the article store (bucket, metric, cardinality, nested).

Every aggregation is a ``groupBy`` over the keyed article table, combined map-side;
the only ordered step (top buckets) is a ``orderBy().limit()`` over the bucket counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.tokens import standard_tokens
from kestrel.plans.articles import BASE_CTE, article_base, integer_text, number_text
from kestrel.sources.tables import read_table

UNITS = ("day", "month", "year")


def tag_buckets(col: str = "tag") -> Column:
    """Distinct lower-cased standard tokens of the tag text."""
    return F.array_distinct(standard_tokens(F.col(col)))


def _in_range(col: Column, lo, hi) -> Column:
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (col >= F.lit(lo))
    if hi is not None:
        cond = cond & (col <= F.lit(hi))
    return F.coalesce(cond, F.lit(False))


def agg_terms(corpus: DataFrame, lo=None, hi=None, size: int = 10) -> DataFrame:
    """Top ``size`` tag buckets by total views, then documents, then tag."""
    rows = corpus
    if lo is not None or hi is not None:
        rows = rows.filter(_in_range(F.col("date"), lo, hi))
    buckets = rows.select(F.explode(tag_buckets()).alias("tag"), integer_text("view").alias("views"))
    agg = buckets.groupBy("tag").agg(
        F.count("*").alias("docs"), F.coalesce(F.sum("views"), F.lit(0)).cast("long").alias("views")
    )
    order = [F.desc("views"), F.desc("docs"), F.asc("tag")]
    top = agg.orderBy(*order).limit(size)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "tag", "docs", "views")


def agg_filtered_sum(corpus: DataFrame, keyword: str, lo, hi) -> DataFrame:
    """Rows with a keyword token in title, author or tag AND a date in ``[lo, hi]``; total price."""
    spark = corpus.sparkSession
    kw = spark.createDataFrame([(keyword,)], "k string").select(standard_tokens(F.col("k")).alias("t")).first()["t"] or []
    if kw:
        fields = F.flatten(F.array(*[F.coalesce(standard_tokens(F.col(c)), F.array().cast("array<string>")) for c in ("title", "author", "tag")]))
        has_kw = F.arrays_overlap(fields, F.array(*[F.lit(t) for t in kw]))
        has_kw = F.coalesce(has_kw, F.lit(False))
    else:
        has_kw = F.lit(True)
    hit = corpus.filter(has_kw & _in_range(F.col("date"), lo, hi))
    return hit.agg(F.count("*").alias("matched"), F.sum(number_text("price")).alias("total_price"))


def _utc_bucket(ts: Column, unit: str) -> Column:
    """Start of the UTC calendar ``unit`` holding ``ts``, independent of the session zone."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))
    start = {"day": day, "month": F.trunc(day, "month"), "year": F.trunc(day, "year")}[unit]
    return F.timestamp_seconds(F.unix_date(start).cast("long") * 86400)


def agg_date_histogram(corpus: DataFrame, unit: str = "day", by_tag: bool = False) -> DataFrame:
    if unit not in UNITS:
        raise ValueError(f"unit must be one of {UNITS}")
    rows = corpus.filter(F.col("date").isNotNull()).select(_utc_bucket(F.col("date"), unit).alias("bucket"), "tag")
    if by_tag:
        tags = tag_buckets()
        rows = rows.select("bucket", F.explode(F.when(F.size(tags) > 0, tags).otherwise(F.array(F.lit("")))).alias("tag"))
    else:
        rows = rows.select("bucket", F.lit("").alias("tag"))
    return rows.groupBy("bucket", "tag").agg(F.count("*").alias("docs"))


def agg_metrics(corpus: DataFrame) -> DataFrame:
    views = integer_text("view")
    return corpus.groupBy("author").agg(
        F.count(views).alias("n"), F.sum(views).alias("sum"), F.avg(views).alias("avg"),
        F.max(views).alias("max"), F.min(views).alias("min"),
    )


def agg_cardinality(corpus: DataFrame, exact: bool = False, rsd: float = 0.01) -> DataFrame:
    """Distinct authors per tag bucket; approximate (HyperLogLog) unless ``exact``."""
    rows = corpus.select(F.explode(tag_buckets()).alias("tag"), "author")
    distinct = F.count_distinct("author") if exact else F.approx_count_distinct("author", rsd)
    return rows.groupBy("tag").agg(distinct.alias("authors"))


def default_filter_predicate() -> Column:
    return number_text("price") >= 100


def agg_filter_bucket(corpus: DataFrame, predicate: Column | None = None) -> DataFrame:
    pred = F.coalesce(predicate if predicate is not None else default_filter_predicate(), F.lit(False))
    return corpus.groupBy("author").agg(
        F.count("*").alias("docs"),
        F.count_if(pred).alias("matching"),
        F.coalesce(F.sum(F.when(pred, integer_text("view"))), F.lit(0)).cast("long").alias("matching_views"),
    )


def related_elements(corpus: DataFrame) -> DataFrame:
    return corpus.select("id", F.posexplode("related").alias("pos", "e")).select(
        "id", F.col("pos").cast("int").alias("pos"), F.col("e.name_value").alias("name_value"), F.col("e.weight").alias("weight")
    )


def agg_nested(corpus: DataFrame) -> DataFrame:
    return related_elements(corpus).groupBy("name_value").agg(
        F.count("*").alias("elements"), F.sum("weight").alias("weight_sum"), F.max("weight").alias("weight_max")
    )


def agg_reverse_nested(corpus: DataFrame) -> DataFrame:
    return related_elements(corpus).groupBy("name_value").agg(
        F.count("*").alias("elements"), F.count_distinct("id").alias("articles")
    )


def article_related_flat(corpus: DataFrame) -> DataFrame:
    first = F.col("related")[0]["name_value"]
    return corpus.select("id", "related", first.alias("first_name")).select(
        "id", F.posexplode("related").alias("pos", "e"), "first_name"
    ).select("id", F.col("pos").cast("int").alias("pos"), "e.name_value", "e.weight", "first_name")


# ----- jobs over a folder of raw tables -----------------------------------------------------

EXAMPLE_FROM = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)
EXAMPLE_TO = dt.datetime(2023, 12, 31, 23, 59, 59, tzinfo=dt.timezone.utc)


def _corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return article_base(read_table(spark, tables_dir, "articles"))


def agg_terms_job(spark, tables_dir):
    return agg_terms(_corpus(spark, tables_dir))


def agg_filtered_sum_job(spark, tables_dir):
    return agg_filtered_sum(_corpus(spark, tables_dir), "spark", EXAMPLE_FROM, EXAMPLE_TO)


def agg_date_histogram_job(spark, tables_dir):
    return agg_date_histogram(_corpus(spark, tables_dir))


def agg_metrics_job(spark, tables_dir):
    return agg_metrics(_corpus(spark, tables_dir))


def agg_cardinality_job(spark, tables_dir):
    return agg_cardinality(_corpus(spark, tables_dir))


def agg_filter_bucket_job(spark, tables_dir):
    return agg_filter_bucket(_corpus(spark, tables_dir))


def agg_nested_job(spark, tables_dir):
    return agg_nested(_corpus(spark, tables_dir))


def agg_reverse_nested_job(spark, tables_dir):
    return agg_reverse_nested(_corpus(spark, tables_dir))


def article_related_flat_job(spark, tables_dir):
    return article_related_flat(_corpus(spark, tables_dir))


# ----- reference SQL (DuckDB dialect) for the tests -------------------------------------------

_VIEWS = r"CASE WHEN regexp_full_match(view, '[+-]?[0-9]+') THEN TRY_CAST(view AS BIGINT) END"
_TAGS = r"list_distinct(regexp_extract_all(lower(tag), '[\p{L}\p{Nd}]+'))"

AGG_TERMS_SQL = "WITH " + BASE_CTE + f""",
buckets AS (SELECT unnest({_TAGS}) AS tag, {_VIEWS} AS views FROM base),
agg AS (SELECT tag, count(*) AS docs, CAST(coalesce(sum(views), 0) AS BIGINT) AS views FROM buckets GROUP BY tag)
SELECT CAST(row_number() OVER (ORDER BY views DESC, docs DESC, tag ASC) AS INTEGER) AS rank, tag, docs, views
FROM agg ORDER BY views DESC, docs DESC, tag ASC LIMIT 10"""

AGG_METRICS_SQL = "WITH " + BASE_CTE + f"""
SELECT author, count(v) AS n, sum(v)::BIGINT AS sum, avg(v) AS avg, max(v) AS max, min(v) AS min
FROM (SELECT author, {_VIEWS} AS v FROM base) GROUP BY author"""

AGG_FILTER_BUCKET_SQL = "WITH " + BASE_CTE + f""",
rows AS (
  SELECT author, {_VIEWS} AS v,
    coalesce(CASE WHEN regexp_full_match(trim(price), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
                  THEN TRY_CAST(trim(price) AS DOUBLE) END >= 100, false) AS hit
  FROM base)
SELECT author, count(*) AS docs, count(*) FILTER (WHERE hit) AS matching,
  CAST(coalesce(sum(v) FILTER (WHERE hit), 0) AS BIGINT) AS matching_views
FROM rows GROUP BY author"""

_ELEMENTS = """elements AS (
  SELECT id, related[i].name_value AS name_value, related[i].weight AS weight, i - 1 AS pos, related[1].name_value AS first_name
  FROM (SELECT id, related, generate_subscripts(related, 1) AS i FROM base WHERE related IS NOT NULL))"""

AGG_NESTED_SQL = "WITH " + BASE_CTE + ", " + _ELEMENTS + """
SELECT name_value, count(*) AS elements, sum(weight)::BIGINT AS weight_sum, max(weight) AS weight_max
FROM elements GROUP BY name_value"""

AGG_REVERSE_NESTED_SQL = "WITH " + BASE_CTE + ", " + _ELEMENTS + """
SELECT name_value, count(*) AS elements, count(DISTINCT id) AS articles FROM elements GROUP BY name_value"""

ARTICLE_RELATED_FLAT_SQL = "WITH " + BASE_CTE + ", " + _ELEMENTS + """
SELECT id, CAST(pos AS INTEGER) AS pos, name_value, weight, first_name FROM elements"""

AGG_DATE_HISTOGRAM_SQL = "WITH " + BASE_CTE + """
SELECT timezone('UTC', date_trunc('day', timezone('UTC', date))) AS bucket, '' AS tag, count(*) AS docs
FROM base WHERE date IS NOT NULL GROUP BY ALL"""

AGG_FILTERED_SUM_SQL = "WITH " + BASE_CTE + r"""
SELECT count(*) AS matched,
  sum(CASE WHEN regexp_full_match(trim(price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(price) AS DOUBLE) END) AS total_price
FROM base
WHERE list_has_any(
        list_concat(coalesce(regexp_extract_all(lower(title), '[\p{L}\p{Nd}]+'), []),
                    coalesce(regexp_extract_all(lower(author), '[\p{L}\p{Nd}]+'), []),
                    coalesce(regexp_extract_all(lower(tag), '[\p{L}\p{Nd}]+'), [])), ['spark'])
  AND date >= TIMESTAMPTZ '2023-01-01 00:00:00+00' AND date <= TIMESTAMPTZ '2023-12-31 23:59:59+00'"""
