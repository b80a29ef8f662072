"""Physical plan shape: no Cartesian products or Python in the core jobs, pruned scans."""

from revlens.plans import activity, curation, similarity


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_jobs_stay_in_the_jvm_without_pair_products(spark, sf001):
    for job in (activity.profile_reviews, curation.curate_reviews_fixed_thresholds,
                curation.class_sentence_count, similarity.class_avg_distance,
                similarity.encoder_similarity_all_products):
        text = plan(job(spark, sf001))
        assert "CartesianProduct" not in text, job.__name__
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, job.__name__


def test_count_queries_read_only_the_columns_they_need(spark, sf001):
    text = plan(activity.count_distinct_users(spark, sf001))
    assert "review_body" not in text and "product_title" not in text
