"""Article-store and facet jobs against their reference SQL on the test and odd tables."""

from __future__ import annotations

import os

import pytest
from conftest import duck_rows, rows_of

from kestrel.plans import articles as A
from kestrel.plans import facets as FA
from kestrel.plans import search as SE

CASES = [
    (A.article_upsert_job, A.ARTICLE_UPSERT_SQL),
    (A.article_patch_job, A.ARTICLE_PATCH_SQL),
    (A.article_delete_keys_job, A.ARTICLE_DELETE_KEYS_SQL),
    (A.article_delete_where_job, A.ARTICLE_DELETE_WHERE_SQL),
    (A.article_get_job, A.ARTICLE_GET_SQL),
    (A.article_cells_job, A.ARTICLE_CELLS_SQL),
    (A.article_table_evolve_job, A.ARTICLE_TABLE_EVOLVE_SQL),
    (A.article_view_bump_job, A.ARTICLE_VIEW_BUMP_SQL),
    (FA.agg_terms_job, FA.AGG_TERMS_SQL),
    (FA.agg_metrics_job, FA.AGG_METRICS_SQL),
    (FA.agg_filter_bucket_job, FA.AGG_FILTER_BUCKET_SQL),
    (FA.agg_nested_job, FA.AGG_NESTED_SQL),
    (FA.agg_reverse_nested_job, FA.AGG_REVERSE_NESTED_SQL),
    (FA.article_related_flat_job, FA.ARTICLE_RELATED_FLAT_SQL),
    (FA.agg_date_histogram_job, FA.AGG_DATE_HISTOGRAM_SQL),
]
TIME_COLS = {"date", "bucket"}


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, folder):
    d = os.path.join(data_root, folder)
    got = job(spark, d)
    cols = [c for c in got.columns if c not in TIME_COLS]
    assert rows_of(got, cols) == duck_rows(sql, d, ["articles", "article_changes"], cols)


SEARCH_CASES = [
    (SE.article_tokens_job, SE.ARTICLE_TOKENS_SQL),
    (SE.search_all_job, SE.SEARCH_ALL_SQL),
    (SE.search_term_job, SE.SEARCH_TERM_SQL),
    (SE.search_terms_job, SE.SEARCH_TERMS_SQL),
    (SE.search_range_job, SE.SEARCH_RANGE_SQL),
    (SE.search_exists_job, SE.SEARCH_EXISTS_SQL),
    (SE.search_prefix_job, SE.SEARCH_PREFIX_SQL),
    (SE.search_nested_job, SE.SEARCH_NESTED_SQL),
    (SE.count_rows_job, SE.COUNT_ROWS_SQL),
    (SE.search_match_job, SE.SEARCH_MATCH_SQL),
    (SE.search_wildcard_job, SE.SEARCH_WILDCARD_SQL),
    (SE.search_regexp_job, SE.SEARCH_REGEXP_SQL),
    (SE.search_constant_score_job, SE.SEARCH_CONSTANT_SCORE_SQL),
    (SE.search_span_first_job, SE.SEARCH_SPAN_FIRST_SQL),
    (SE.search_boosting_job, SE.SEARCH_BOOSTING_SQL),
    (SE.search_dis_max_job, SE.SEARCH_DIS_MAX_SQL),
    (SE.search_multi_match_job, SE.SEARCH_MULTI_MATCH_SQL),
    (SE.search_bool_job, SE.SEARCH_BOOL_SQL),
    (FA.agg_filtered_sum_job, FA.AGG_FILTERED_SUM_SQL),
    (SE.search_score_breakdown_job, SE.SEARCH_SCORE_BREAKDOWN_SQL),
    (SE.search_common_terms_job, SE.SEARCH_COMMON_TERMS_SQL),
    (SE.search_phrase_prefix_job, SE.SEARCH_PHRASE_PREFIX_SQL),
    (SE.search_span_near_job, SE.SEARCH_SPAN_NEAR_SQL),
    (SE.search_span_or_not_job, SE.SEARCH_SPAN_OR_NOT_SQL),
    (SE.search_free_text_job, SE.SEARCH_FREE_TEXT_SQL),
    (SE.multi_search_job, SE.MULTI_SEARCH_SQL),
    (SE.article_postings_job, SE.ARTICLE_POSTINGS_SQL),
    (SE.search_fuzzy_job, SE.SEARCH_FUZZY_SQL),
    (SE.export_matches_job, SE.EXPORT_MATCHES_SQL),
]


@pytest.mark.parametrize("job,sql", SEARCH_CASES, ids=[c[0].__name__ for c in SEARCH_CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_search_matches_reference_sql(spark, data_root, job, sql, folder):
    d = os.path.join(data_root, folder)
    got = job(spark, d)
    assert rows_of(got) == duck_rows(sql, d, ["articles"], got.columns)
