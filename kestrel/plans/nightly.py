"""The jobs as they run on a schedule: each stores its result, and what it rejects, and returns the stored result.

Each job takes a ``target``, the folder or catalog table that holds its output; a run into the
same target replaces what the earlier one stored. Without a target, output goes to a new folder
under the cluster's shared folder or to a new table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.applog import parse_app_lines
from kestrel.operators import index_segments, pages
from kestrel.operators.search import write_index
from kestrel.plans import articles, counters, owners, search, staff, text, weblog
from kestrel.session import shared_dir
from kestrel.sources.archives import write_page_index
from kestrel.sources.files import ingest_staff_files
from kestrel.sources.sinks import sink_judged, sink_parquet_by_day, sink_routed, sink_table, sink_text
from kestrel.sources.snapshots import read_snapshot, versions, write_snapshot
from kestrel.sources.tables import read_table


def _by_day(df: DataFrame, root: str, day: str) -> DataFrame:
    """``df`` stored by day and read back."""
    sink_parquet_by_day(df, f"{root}/rows", day)
    return df.sparkSession.read.schema(df.schema).parquet(f"{root}/rows").select(df.columns)


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def clean_access_log(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The clean access log by day; lines that cannot be parsed are kept beside it with the reason."""
    judged = weblog.judged_access_log(read_table(spark, tables_dir, "access_lines"), weblog.dimension_job(spark, tables_dir))
    return sink_judged(judged, target or shared_dir(spark, "clean-access-log"), weblog.CLEAN_COLUMNS, ["line", "reason"], "date")


def format_access_log(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The access log as tab-separated text files; lines that cannot be read are kept beside them with the reason."""
    root = target or shared_dir(spark, "formatted-access-log")
    judged = weblog.judged_format(read_table(spark, tables_dir, "access_lines"))
    rows = sink_judged(judged, root, ["time", "uri", "bytes", "ip"], ["raw", "reason"])
    sink_text(rows, f"{root}/lines", "overwrite")
    return weblog.with_joined_line(rows)


def ip_range_dimension(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The table of address ranges with their regions; invalid and overlapping ranges are kept beside it."""
    root = target or shared_dir(spark, "ip-ranges")
    ranges, rejects = weblog.ip_range_dimension(
        read_table(spark, tables_dir, "ip_ranges"), read_table(spark, tables_dir, "region_codes"))
    rejects.write.mode("overwrite").parquet(f"{root}/rejects")
    return _stored(ranges, f"{root}/rows")


def _new_table(name: str) -> str:
    return f"{name}_{uuid.uuid4().hex[:10]}"


def _published(clean: DataFrame, report: str, target: str | None) -> DataFrame:
    table = target or _new_table(f"report_{report}")
    weblog.publish_report(clean.sparkSession, clean, report, table)
    return clean.sparkSession.table(table).select(weblog.REPORT_COLUMNS[report])


def daily_endpoint_counts(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Requests per day and endpoint, published as a report table."""
    return _published(weblog.clean_job(spark, tables_dir), "endpoints", target)


def top_endpoints_per_region(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The busiest endpoints of each region and day, published as a report table."""
    return _published(weblog.clean_job(spark, tables_dir), "regions", target)


def daily_play_type_counts(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Requests per day and play type, published as a report table.

    The number of requests whose play type is no integer is counted on the way and kept as the
    table's property ``non_integer_play_types``.
    """
    odd = Observation()
    clean = weblog.clean_job(spark, tables_dir).observe(odd, F.count_if(weblog.is_odd_play_type()).alias("n"))
    target = target or _new_table("report_play_types")
    report = _published(clean, "play_types", target)
    spark.sql(f"ALTER TABLE {target} SET TBLPROPERTIES ('non_integer_play_types' = '{odd.get['n']}')")
    return report


def active_owners_trend(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Owners active in the last day, week and month, from the daily summaries that the run stores."""
    root = target or shared_dir(spark, "owner-days")
    owners.store_owner_days(weblog.owner_requests(read_table(spark, tables_dir, "access_lines")), root)
    return owners.active_owners_trend(owners.owner_days(spark, root))


def app_log_clean(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The clean application log by day; unparsable lines are kept beside it."""
    judged = parse_app_lines(read_table(spark, tables_dir, "app_lines"))
    columns = ["day", "endpoint", "code", "status", "ip", "received_at"]
    return sink_judged(judged, target or shared_dir(spark, "clean-app-log"), columns, ["line", "received_at", "reason"], "day")


def backfill_daily_counters(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The daily counters recomputed from the log, each day replacing its earlier counters."""
    rows = counters.backfill_daily_counters_job(spark, tables_dir)
    keyed = rows.withColumn("day", F.substring_index("row_key", "_", 1).cast("int"))
    return _by_day(keyed, target or shared_dir(spark, "daily-counters"), "day").drop("day")


def dept_headcount(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Rows and salaries per department, saved as a catalog table."""
    table = target or _new_table("dept_headcount")
    sink_table(staff.dept_headcount_job(spark, tables_dir), table)
    return spark.table(table)


def _snapshot(df: DataFrame, root: str) -> DataFrame:
    """``df`` written as the next version of the keyed table at ``root``, and that version."""
    return read_snapshot(df.sparkSession, root, write_snapshot(df.sparkSession, df, root))


def article_upsert(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """A new version of the article table after the feed's replacements."""
    return _snapshot(articles.article_upsert_job(spark, tables_dir), target or shared_dir(spark, "articles"))


def article_apply_changes(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """A new version of the article table after the whole change feed; changes that cannot be applied are kept beside it."""
    root = target or shared_dir(spark, "articles")
    articles.article_change_rejects_job(spark, tables_dir).write.mode("overwrite").parquet(f"{root}/rejects")
    return _snapshot(articles.article_apply_changes_job(spark, tables_dir), root)


def article_index_refresh(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Postings of the article table after the change feed.

    The index lies under ``target`` with the versions of the article table that it describes. The
    first run indexes all articles; every run then adds a segment with the articles whose texts
    the feed changed.
    """
    root = target or shared_dir(spark, "article-index")
    store, index, fields = f"{root}/articles", f"{root}/index", search.TEXT_FIELDS
    if not versions(spark, store):
        base = _snapshot(articles.article_base(read_table(spark, tables_dir, "articles")).select("id", *fields), f"{root}/first-articles")
        index_segments.create(spark, index)
        index_segments.add_segment(base.limit(0), base, fields, index)
    else:
        base = read_snapshot(spark, store)
    changed = article_apply_changes(spark, tables_dir, store)
    index_segments.add_segment(base, changed, fields, index)
    return index_segments.read_postings(spark, index)


def article_listing(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The article list of the site, greatest ids first, stored page by page."""
    root = target or shared_dir(spark, "article-pages")
    pages.store_pages(articles.article_base(read_table(spark, tables_dir, "articles")).select("id", "title"), "id", root)
    return spark.read.parquet(root).select("page", "place", "id", "title", "after")


def article_table_evolve(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """A new version of the article table with changed columns."""
    return _snapshot(articles.article_table_evolve_job(spark, tables_dir), target or shared_dir(spark, "articles"))


def article_bulk_load(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Articles loaded into a catalog table; documents that it already has are not loaded again.

    The numbers of rows loaded and ids generated by the run are kept as the table's properties.
    """
    table = target or _new_table("articles")
    loaded = articles.load_into_table(spark, articles.article_bulk_load_job(spark, tables_dir), table)
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES (" + ", ".join(f"'loaded_{name}' = '{n}'" for name, n in loaded.items()) + ")")
    return spark.table(table)


def article_postings(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The postings of all text fields, stored in term order with each field's statistics for later searches."""
    root = target or shared_dir(spark, "postings")
    write_index(search.article_index(read_table(spark, tables_dir, "articles")), root)
    return spark.read.parquet(f"{root}/postings")


def export_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matching documents as JSON lines in files of bounded size."""
    matches = _stored(search.export_matches_job(spark, tables_dir), f"{shared_dir(spark, 'matches')}/rows")
    search.write_export(matches, f"{shared_dir(spark, 'export')}/json")
    return matches


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts, stored as tab-separated text as well."""
    root = shared_dir(spark, "word-count")
    counts = _stored(text.word_count_job(spark, tables_dir), f"{root}/rows")
    sink_text(counts, f"{root}/text")
    return counts


def brand_units_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units per brand in one folder for each route; lines that cannot be read are kept beside them."""
    root = shared_dir(spark, "brand-units")
    _, rejects = text.parse_brand_lines(read_table(spark, tables_dir, "brand_lines"))
    rejects.write.parquet(f"{root}/rejects")
    units = text.brand_units_by_route_job(spark, tables_dir)
    sink_routed(units, f"{root}/rows")
    return spark.read.schema(units.schema).parquet(f"{root}/rows").select(units.columns)


def employees_json_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff rows as JSON lines, written as text files."""
    rows = staff.employees_json_job(spark, tables_dir)
    sink_text(rows, f"{shared_dir(spark, 'employees-json')}/json")
    return rows


def staff_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff rows of all uploaded files in one table; rejected lines are kept with path and line number."""
    root = shared_dir(spark, "staff-files")
    rows, rejects = ingest_staff_files(read_table(spark, tables_dir, "uploaded_files"))
    rejects.write.parquet(f"{root}/rejects")
    return _stored(rows, f"{root}/rows")


def archive_index(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Pages of all web archives by URL and time; unreadable and incomplete records are kept beside it with the reason."""
    return write_page_index(read_table(spark, tables_dir, "web_archives"), target or shared_dir(spark, "archive-index"))
