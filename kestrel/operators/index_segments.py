"""A search index that grows by segments, so that a refresh writes only what changed.

A segment holds the postings of the documents it brings and marks the documents it touches: of
each document the latest segment that touches it counts, and a deleted document has a mark but
no postings. How many documents hold a term is kept in a table of its own, as differences that
are added up; so it may change for documents whose postings stay. A segment's statistics are
written last, and readers ignore segments without them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.search import field_tokens

SCHEMAS = {
    "postings": "field string, term string, id string, tf int, positions array<int>, dl int, segment int",
    "touched": "id string, segment int",
    "frequencies": "field string, term string, df long, segment int",
    "statistics": "field string, docs long, tokens long, segment int",
}


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root}/{name}")


def create(spark: SparkSession, root: str) -> None:
    """Make sure that an index, empty at first, lies at ``root``."""
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.mode("append").partitionBy("segment").parquet(f"{root}/{name}")


def _complete(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The rows of a table without those of segments that a failed refresh left behind."""
    done = _table(spark, root, "statistics").select("segment").distinct()  # a row for each refresh
    return _table(spark, root, name).join(F.broadcast(done), "segment")


def _next_segment(spark: SparkSession, root: str) -> int:
    seen = [_table(spark, root, name).agg(F.max("segment")).first()[0] or 0 for name in SCHEMAS]
    return max(seen) + 1


def _postings(docs: DataFrame, fields: list[str]) -> DataFrame:
    found = field_tokens(docs, fields).groupBy("field", "term", "id").agg(
        F.count("*").cast("int").alias("tf"), F.sort_array(F.collect_list(F.col("position").cast("int"))).alias("positions"))
    lengths = found.groupBy("field", "id").agg(F.sum("tf").cast("int").alias("dl"))
    return found.join(lengths, ["field", "id"])


def add_segment(before: DataFrame, after: DataFrame, fields: list[str], root: str) -> bool:
    """Bring the index at ``root`` from the documents ``before`` to those ``after``; returns whether it changed.

    Both hold ``id``, once each, and the text ``fields``. They are compared by hash; only documents
    that differ are tokenised and written, and nothing is if none does. The result is that of an
    index built afresh.
    """
    spark = after.sparkSession
    texts = F.xxhash64(*[x for f in fields for x in (F.col(f), F.col(f).isNull())])  # hashes pass over nulls
    both = before.select("id", texts.alias("old")).join(after.select("id", texts.alias("new")), "id", "full_outer")
    changed = both.where(~F.col("old").eqNullSafe(F.col("new"))).persist()
    try:
        docs_gone, docs_new = changed.agg(F.count("old"), F.count("new")).first()
        if not docs_gone + docs_new:
            return False
        segment = _next_segment(spark, root)
        old, new = (docs.select("id", *fields).join(changed.select("id"), "id", "left_semi") for docs in (before, after))

        def write(df: DataFrame, name: str) -> None:
            df.write.mode("append").parquet(f"{root}/{name}/segment={segment}")

        write(_postings(new, fields).repartition("field", "term").sortWithinPartitions("field", "term", "id")
              .select("field", "term", "id", "tf", "positions", "dl"), "postings")
        write(changed.select("id"), "touched")
        written = spark.read.schema(SCHEMAS["postings"]).parquet(f"{root}/postings/segment={segment}")
        counts = written.select("field", "term", F.lit(1).alias("df"), "tf").union(
            field_tokens(old, fields).groupBy("field", "term", "id").agg(F.count("*").alias("n")).select("field", "term", F.lit(-1), -F.col("n")))
        terms = counts.groupBy("field", "term").agg(F.sum("df").alias("df"), F.sum("tf").alias("tokens")).persist()
        write(terms.where("df <> 0").select("field", "term", "df"), "frequencies")
        tokens = {r.field: r.n for r in terms.groupBy("field").agg(F.sum("tokens").alias("n")).collect()}
        terms.unpersist()
        write(spark.createDataFrame([(f, docs_new - docs_gone, tokens.get(f, 0)) for f in fields], "field string, docs long, tokens long"), "statistics")
        return True
    finally:
        changed.unpersist()


def read_postings(spark: SparkSession, root: str) -> DataFrame:
    """``(field, term, id, tf, positions, dl, df)`` of the documents as they are now."""
    postings, touched, frequencies = (_complete(spark, root, name) for name in ("postings", "touched", "frequencies"))
    latest = touched.groupBy("id").agg(F.max("segment").alias("segment"))
    frequencies = frequencies.groupBy("field", "term").agg(F.sum("df").alias("df"))
    return postings.join(latest, ["id", "segment"]).join(frequencies, ["field", "term"]).select(
        "field", "term", "id", "tf", "positions", "dl", "df")


def read_statistics(spark: SparkSession, root: str) -> DataFrame:
    """``(field, docs, avgdl)``: documents, texts without tokens included, and the average length of each field."""
    total = _table(spark, root, "statistics").groupBy("field").agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))
    return total.select("field", "docs", F.when(F.col("docs") > 0, F.col("tokens") / F.col("docs")).otherwise(0.0).alias("avgdl"))
