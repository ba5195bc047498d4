"""Selection of documents whose words resemble those of a target collection."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.common import documents, free_name, stored, text_udf

# Lower-cases A-Z and turns every other ASCII character except digits and a-z into a blank.
# Bytes from 0x80 on, which make up all other characters in UTF-8, stay as they are.
WORD_BYTES = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b > 127 else 32 for b in range(256))


def feature_hashes(text: bytes, longest: int) -> tuple[Counter, int]:
    """How often each crc32 of a run of 1 to ``longest`` words occurs, and the number of words.

    The words of a run are joined by one blank. A run's checksum continues that of the run
    without its last word, so no run is ever built as text.
    """
    words = text.translate(WORD_BYTES).split()
    sums = list(map(crc32, words))
    found = Counter(sums)
    for n in range(1, longest):
        sums = [crc32(b" " + word, start) for start, word in zip(sums, words[n:])]
        found.update(sums)
    return found, len(words)


def bucket_counts(texts: DataFrame, buckets: int, longest: int) -> np.ndarray:
    """Features of all texts by bucket, the checksum modulo ``buckets``. Null texts have none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                if text.is_valid:
                    found, _ = feature_hashes(text.as_buffer().to_pybytes(), longest)
                    np.add.at(counts, np.fromiter(found.keys(), np.int64, len(found)) % buckets,
                              np.fromiter(found.values(), np.int64, len(found)))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    total = np.zeros(buckets, np.int64)
    for row in texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row.bucket] = row.n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of each bucket's share in the target over that in the corpus, one added to all counts."""
    size = len(corpus)
    ours, theirs = float(corpus.sum() + size), float(target.sum() + size)
    return np.array([math.floor(1000 * math.log((t + 1.0) * ours / ((s + 1.0) * theirs))) for s, t in zip(corpus.tolist(), target.tolist())])


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, longest: int = 1,
             buckets: int = 10_000, seed: str = "2024") -> DataFrame:
    """Draw ``percent`` of the documents, likelier the more their words resemble the ``target`` texts.

    Returns ``(doc_id, n_features, weight, score, rank)`` for every document. The weight adds up
    the gains of a document's features: the hashed word runs that are commoner in the target
    than in ``docs`` count for it, the others against it. The score adds Gumbel noise made from
    the seed and the id, so taking the highest scores draws without replacement in
    proportion to the exponentials of the weights. Drawn documents are ranked from 1; the rest
    have a null rank.

    Documents with fewer than ``min_words`` words are scored but neither drawn nor counted for
    the share. Null texts are empty. Rows without an id have no noise: their score is null and
    they are not drawn. Rows that repeat an id and score rank in no set order. The only values
    that pass through the driver are ``buckets`` counts of each collection.
    """
    gains = bucket_gains(bucket_counts(docs, buckets, longest), bucket_counts(target, buckets, longest))

    def weigh(text: bytes) -> dict[str, int]:
        found, n_words = feature_hashes(text, longest)
        counts = np.fromiter(found.values(), np.int64, len(found))
        weight = gains[np.fromiter(found.keys(), np.int64, len(found)) % buckets] @ counts
        return {"n_words": n_words, "n_features": int(counts.sum()), "weight": int(weight)}

    parts = {"n_words": pa.int64(), "n_features": pa.int64(), "weight": pa.int64()}
    of_text = text_udf(weigh, pa.struct(parts), "n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = stored(
        docs.select("doc_id", of_text("text").alias("f")).select("doc_id", "f.*")
        .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(share)))), "scores")
    fit = (F.col("n_words") >= min_words) & F.col("score").isNotNull()
    drawn = percent * scored.where(fit).count() // 100
    ranked = global_rank(scored.where(fit), ["-score", "doc_id"], "rank")
    return ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).unionByName(
        scored.where(~fit).withColumn("rank", F.lit(None).cast("long"))).select("doc_id", "n_features", "weight", "score", "rank")


def global_rank(df: DataFrame, order: list[str], name: str) -> DataFrame:
    """``df`` with each row's place from 1 in the order of the SQL expressions ``order``.

    Rows are dealt by range, numbered within their part, and moved on by the sizes of the
    parts before, so no task sees more than its part.
    """
    part = free_name(df, "part")
    keys = [F.expr(x) for x in order]
    dealt = stored(df.repartitionByRange(*keys).withColumn(part, F.spark_partition_id()), "ranges")
    sizes = dealt.groupBy(part).agg(F.count("*").alias("size"))
    before = sizes.select(part, (F.sum("size").over(Window.orderBy(part)) - F.col("size")).alias("before"))
    place = F.row_number().over(Window.partitionBy(part).orderBy(*keys))
    return dealt.withColumn(name, place).join(F.broadcast(before), part).withColumn(name, F.col(name) + F.col("before")).select(*df.columns, name)


def resampling_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by their likeness to the benchmark texts."""
    return resample(documents(spark, tables_dir), documents(spark, tables_dir, "benchmark"))
