"""Each query against its DuckDB statement over the same tables."""

import pytest

from revlens.plans import activity, curation, similarity, text
from tests.compare import assert_same

CASES = {
    "latest_review_versions": (activity.latest_review_versions, activity.LATEST_REVIEW_VERSIONS_SQL),
    "upsert_reviews_latest": (activity.upsert_reviews_latest, activity.UPSERT_REVIEWS_LATEST_SQL),
    "unmatched_removals": (activity.unmatched_removals, activity.UNMATCHED_REMOVALS_SQL),
    "project_reviews": (activity.project_reviews, activity.PROJECT_REVIEWS_SQL),
    "count_reviews": (activity.count_reviews, activity.COUNT_REVIEWS_SQL),
    "count_distinct_users": (activity.count_distinct_users, activity.COUNT_DISTINCT_USERS_SQL),
    "count_distinct_products": (activity.count_distinct_products, activity.COUNT_DISTINCT_PRODUCTS_SQL),
    "reviews_per_user": (activity.reviews_per_user, activity.REVIEWS_PER_USER_SQL),
    "reviews_per_product": (activity.reviews_per_product, activity.REVIEWS_PER_PRODUCT_SQL),
    "median_reviews_per_user": (activity.median_reviews_per_user, activity.MEDIAN_REVIEWS_PER_USER_SQL),
    "median_reviews_per_product": (activity.median_reviews_per_product, activity.MEDIAN_REVIEWS_PER_PRODUCT_SQL),
    "top_users_by_reviews": (activity.top_users_by_reviews, activity.TOP_USERS_BY_REVIEWS_SQL),
    "top_products_by_reviews": (activity.top_products_by_reviews, activity.TOP_PRODUCTS_BY_REVIEWS_SQL),
    "max_reviews_by_user": (activity.max_reviews_by_user, activity.MAX_REVIEWS_BY_USER_SQL),
    "max_reviews_for_product": (activity.max_reviews_for_product, activity.MAX_REVIEWS_FOR_PRODUCT_SQL),
    "product_polarity_counts": (activity.product_polarity_counts, activity.PRODUCT_POLARITY_COUNTS_SQL),
    "category_review_profile": (activity.category_review_profile, activity.CATEGORY_REVIEW_PROFILE_SQL),
    "filter_product": (text.filter_product, text.FILTER_PRODUCT_SQL),
    "filter_has_body": (text.filter_has_body, text.FILTER_HAS_BODY_SQL),
    "positive_reviews": (text.positive_reviews, text.POSITIVE_REVIEWS_SQL),
    "negative_reviews": (text.negative_reviews, text.NEGATIVE_REVIEWS_SQL),
    "filter_multi_sentence": (text.filter_multi_sentence, text.FILTER_MULTI_SENTENCE_SQL),
    "split_sentences": (text.split_sentences, text.SPLIT_SENTENCES_SQL),
    "count_sentences": (text.count_sentences, text.COUNT_SENTENCES_SQL),
    "index_sentences": (text.index_sentences, text.INDEX_SENTENCES_SQL),
    "normalize_sentences": (text.normalize_sentences, text.NORMALIZE_SENTENCES_SQL),
    "tokenize_words": (text.tokenize_words, text.TOKENIZE_WORDS_SQL),
    "filter_empty_sentences": (text.filter_empty_sentences, text.FILTER_EMPTY_SENTENCES_SQL),
    "curate_reviews": (curation.curate_reviews, curation.CURATE_REVIEWS_SQL),
    "curate_reviews_fixed_thresholds": (curation.curate_reviews_fixed_thresholds,
                                            curation.CURATE_REVIEWS_FIXED_THRESHOLDS_SQL),
    "filter_active_users": (curation.filter_active_users, curation.FILTER_ACTIVE_USERS_SQL),
    "filter_popular_products": (curation.filter_popular_products, curation.FILTER_POPULAR_PRODUCTS_SQL),
    "median_sentences_per_user": (curation.median_sentences_per_user, curation.MEDIAN_SENTENCES_PER_USER_SQL),
    "median_sentences_per_product": (curation.median_sentences_per_product, curation.MEDIAN_SENTENCES_PER_PRODUCT_SQL),
    "top_users_by_median_sentences": (curation.top_users_by_median_sentences,
                                      curation.TOP_USERS_BY_MEDIAN_SENTENCES_SQL),
    "top_products_by_median_sentences": (curation.top_products_by_median_sentences,
                                         curation.TOP_PRODUCTS_BY_MEDIAN_SENTENCES_SQL),
    "class_sentence_count": (curation.class_sentence_count, curation.CLASS_SENTENCE_COUNT_SQL),
    "class_token_sentences": (curation.class_token_sentences, curation.CLASS_TOKEN_SENTENCES_SQL),
    "class_avg_distance": (similarity.class_avg_distance, similarity.CLASS_AVG_DISTANCE_SQL),
    "total_distance_per_sentence": (similarity.total_distance_per_sentence,
                                    similarity.TOTAL_DISTANCE_PER_SENTENCE_SQL),
    "mean_distance_per_sentence": (similarity.mean_distance_per_sentence, similarity.MEAN_DISTANCE_PER_SENTENCE_SQL),
    "class_center": (similarity.class_center, similarity.CLASS_CENTER_SQL),
    "center_neighbours": (similarity.center_neighbours, similarity.CENTER_NEIGHBOURS_SQL),
    "embedding_class_report": (similarity.embedding_class_report, similarity.EMBEDDING_CLASS_REPORT_SQL),
    "embed_sentences": (similarity.embed_sentences, similarity.EMBED_SENTENCES_SQL),
    "encoder_similarity_report": (similarity.encoder_similarity_report, similarity.ENCODER_SIMILARITY_REPORT_SQL),
    "encoder_similarity_all_products": (similarity.encoder_similarity_all_products,
                                        similarity.ENCODER_SIMILARITY_ALL_PRODUCTS_SQL),
    "polarity_spread_gap": (similarity.polarity_spread_gap, similarity.POLARITY_SPREAD_GAP_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(name, spark, sf001, duck):
    job, sql = CASES[name]
    assert_same(job(spark, sf001), duck, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql_on_odd_rows(name, spark, odd_dir, duck_odd):
    job, sql = CASES[name]
    assert_same(job(spark, odd_dir), duck_odd, sql)
