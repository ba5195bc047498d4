"""Removal of lines that repeat, up to one changed word, a line seen earlier in the corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.common import BROADCAST_BYTES, WORD, documents, free_name, small_side, stored

# One edited word is allowed in lines of at least this many words, so at most a tenth of a line.
MIN_WORDS_FOR_EDIT = 10

# A place in the corpus is one number, so that minima over places combine in hash tables.
PLACE = "decimal(38,0)"


def _lines(docs: DataFrame) -> DataFrame:
    """Lines that hold a word: the document's id and text hash, the line's number, place and words."""
    lines = docs.where("doc_id is not null").select(
        "doc_id", F.xxhash64("text").alias("version"), F.posexplode(F.split("text", "\n", -1)).alias("line_no", "line"))
    return lines.where(F.col("line").rlike(WORD)).select(
        "doc_id", "version", "line_no",
        (F.col("doc_id").cast(PLACE) * F.lit(2**31) + F.col("line_no")).cast(PLACE).alias("place"),
        F.array_remove(F.split("line", r"[\x20\x09-\x0D]+"), "").alias("words"),
    )


def _halves(words: Column) -> Column:
    """Hashed halves of a line, of which two lines one edit apart share at least one.

    The edit leaves the first or the last half of the shorter line untouched. Halves are
    taken for the line's own length and for one word less, so that a line meets those of
    its length and those one word shorter.
    """
    n = F.size(words)
    halves = []
    for k in (F.floor(n / 2).cast("int"), F.floor((n - 1) / 2).cast("int")):
        halves += [F.xxhash64(F.lit("head"), k, F.slice(words, F.lit(1), k)),
                   F.xxhash64(F.lit("tail"), k, F.slice(words, n - k + 1, k))]
    return F.array_distinct(F.array(*halves))


def _deletion_keys(texts: DataFrame) -> DataFrame:
    """The deletion neighbourhood of each line, as hashed keys ``(place, head, tail)``.

    A key hashes the words before a spot and those behind it: once with the word at the
    spot left out, for every word, and once with nothing left out, for every gap. Two
    lines share a key exactly if one becomes the other by replacing, inserting or deleting
    one word. The hashes are running XORs over the words with their distances from the
    start and from the end, so a line costs time in proportion to its length.
    """
    words = texts.select("place", "version", F.size("words").alias("n"), F.posexplode("words").alias("i", "word"))
    line = Window.partitionBy("place", "version")
    upto = line.orderBy("i").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hashed = words.select("place", "version", "n", "i", F.xxhash64("i", "word").alias("from_start"),
                          F.xxhash64(F.col("n") - F.col("i"), "word", F.lit("end")).alias("from_end"))
    sums = hashed.select(
        "place", "n", "i", "from_start", "from_end", F.bit_xor("from_start").over(upto).alias("head"),
        F.bit_xor("from_end").over(upto).bitwiseXOR(F.bit_xor("from_end").over(line)).alias("tail"))
    before = F.col("head").bitwiseXOR(F.col("from_start"))
    onward = F.col("tail").bitwiseXOR(F.col("from_end"))
    # The gap behind a word is the gap before the next one, so only the last word adds its own.
    keys = F.array_compact(F.array(
        F.struct(before.alias("head"), F.col("tail")), F.struct(before.alias("head"), onward.alias("tail")),
        F.when(F.col("i") == F.col("n") - 1, F.struct(F.col("head"), F.col("tail")))))
    return sums.select("place", F.explode(keys).alias("k")).select("place", "k.head", "k.tail")


def within_one_edit(a: Column, b: Column) -> Column:
    """Whether word list ``a`` becomes ``b`` by at most one replaced, inserted or deleted word."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False).cast("int")

    def rest(words: Column, start: Column) -> Column:
        return F.slice(words, start, F.size(words) + 1)

    same_after = (
        F.when(F.size(a) == F.size(b), rest(a, differs + 1) == rest(b, differs + 1))
        .when(F.size(a) == F.size(b) + 1, rest(a, differs + 1) == rest(b, differs))
        .when(F.size(b) == F.size(a) + 1, rest(a, differs) == rest(b, differs + 1))
        .otherwise(False)
    )
    return (differs == 0) | same_after


def repeated_lines(docs: DataFrame, min_words_for_edit: int = MIN_WORDS_FOR_EDIT) -> DataFrame:
    """Lines that have an earlier copy: ``(doc_id, version, line_no)``, ``version`` hashing the text.

    Earlier means a smaller ``(doc_id, line_no)``. A copy has the same words; in lines of at
    least ``min_words_for_edit`` words one word may be replaced, inserted or deleted. Lines
    with more edits stay, however long they are.

    Equal lines are first reduced to their earliest place. Of the distinct lines only those
    that share half of their words with another can be one edit from it, so only these get
    a deletion neighbourhood. Lines that share a key are all within one edit of each other;
    each is therefore set against the earliest only, never against all, and the edit
    distance of that pair is verified.
    """
    lines = _lines(docs)
    words = F.col("words")
    seen = stored(
        lines.select("doc_id", "version", "line_no", "place", F.xxhash64(words).alias("h"), F.hash(words).alias("h2"),
                     F.when(F.size(words) >= min_words_for_edit, _halves(words)).alias("halves")),
        "line-hashes")
    first = seen.groupBy("h", "h2").agg(F.min("place").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    copies = seen.join(first, ["h", "h2"]).where("place > first").select("doc_id", "version", "line_no")

    halves = seen.select("place", "h", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("h").alias("a"), F.max("h").alias("b")).where("a <> b").select("half")
    similar = halves.join(shared, "half", "left_semi").groupBy("h").agg(F.min("place").alias("place"))
    candidates = stored(similar.select("place"), "near-line-places")
    texts = stored(
        lines.join(small_side(candidates, 24), "place").select("doc_id", "version", "line_no", "place", "words"),
        "near-lines")

    # Rows can share a place: equal rows count once, different texts each by themselves.
    keys = stored(_deletion_keys(texts.select("place", "version", "words").dropDuplicates(["place", "version"])), "deletion-keys")
    earliest = keys.groupBy("head", "tail").agg(F.min("place").alias("earlier"), F.max("place").alias("latest")).where("earlier < latest")
    pairs = keys.join(earliest, ["head", "tail"]).where("earlier < place").select("place", "earlier").distinct()
    earlier_texts = texts.select(F.col("place").alias("earlier"), F.col("words").alias("earlier_words"))
    edited = (
        pairs.join(texts, "place").join(earlier_texts, "earlier")
        .where(within_one_edit(F.col("words"), F.col("earlier_words"))).select("doc_id", "version", "line_no")
    )
    return copies.union(edited).distinct()


def drop_repeated_lines(docs: DataFrame, min_words_for_edit: int = MIN_WORDS_FOR_EDIT,
                        count_column: str | None = None) -> DataFrame:
    """``docs`` without the lines that ``repeated_lines`` finds; every document keeps its row.

    A document whose lines are all copies keeps an empty text. Lines without a word never
    count as copies. Null texts stay null. Rows without a ``doc_id`` have no order: they
    pass unchanged and are nobody's earlier copy. Rows that repeat a ``doc_id`` are equal in
    rank, so equal lines at equal places in them all stay. ``count_column`` names an added
    column with the number of lines dropped.
    """
    dropped = stored(repeated_lines(docs, min_words_for_edit), "repeated-lines")
    id_, version, gone = (free_name(docs, x) for x in ("dropped_id", "dropped_version", "dropped_lines"))
    by_doc = dropped.groupBy(F.col("doc_id").alias(id_), F.col("version").alias(version)).agg(
        F.collect_list("line_no").alias(gone))
    if dropped.count() * 24 <= BROADCAST_BYTES:
        by_doc = F.broadcast(by_doc)
    lines = F.split("text", "\n", -1)
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(gone))
    text = F.when(F.col(gone).isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n"))
    joined = docs.join(by_doc, (F.col("doc_id") == F.col(id_)) & (F.xxhash64("text") == F.col(version)), "left")
    columns = [text.alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns]
    if count_column:
        columns.append(F.coalesce(F.size(gone), F.lit(0)).alias(count_column))
    return joined.select(columns)


def line_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the lines that repeat earlier ones removed, and how many these were."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    return drop_repeated_lines(docs, count_column="dropped_lines")
