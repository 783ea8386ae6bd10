"""Estimated counts stay within their stated error; the classifier reaches its quality bar."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from changeline.operators.reports import approx_distinct_pages, wiki_day_changes
from changeline.operators.rollup import approx_rollup_changes, filter_day, rollup_changes
from changeline.plans.classifier import TEST_DAYS, TRAIN_DAYS, score_days, train_bot_model
from changeline.schemas import ROLLUP_KEYS
from tests.conftest import data_dir


def test_approx_rollup_within_bound(spark):
    landed = filter_day(spark.read.parquet(f"{data_dir('sf0.01')}/landed_changes.parquet"), "20260303")
    exact = rollup_changes(landed).withColumnRenamed("count_comments", "exact")
    est = approx_rollup_changes(landed)
    j = exact.join(est, [exact[k].eqNullSafe(est[k]) for k in ROLLUP_KEYS], "full_outer")
    rows = j.select("exact", "count_comments").collect()
    assert len(rows) == exact.count() == est.count()
    for r in rows:
        assert r.exact is not None and r.count_comments is not None
        assert abs(r.count_comments - r.exact) <= max(1, 0.1 * r.exact)
        assert (r.count_comments == 0) == (r.exact == 0)


def test_approx_distinct_pages_within_bound(spark):
    landed = spark.read.parquet(f"{data_dir('sf0.1')}/landed_changes.parquet")
    exact = wiki_day_changes(landed)
    est = approx_distinct_pages(landed)
    j = exact.join(est, [exact.ts.eqNullSafe(est.ts), exact.wiki.eqNullSafe(est.wiki)])
    rows = j.select(exact.changes.alias("c1"), est.changes.alias("c2"), "distinct_pages", "pages",
                    "distinct_users", "users").collect()
    assert len(rows) == exact.count() == est.count()
    within5 = 0
    for r in rows:
        assert r.c1 == r.c2
        for e, a in ((r.distinct_pages, r.pages), (r.distinct_users, r.users)):
            assert abs(a - e) <= 0.1 * e and (a == 0) == (e == 0)
            within5 += abs(a - e) <= 0.05 * e
    assert within5 >= 0.95 * 2 * len(rows)


def test_bot_classifier_auc_and_saved_model(spark, scratch):
    landed = spark.read.parquet(f"{data_dir('sf0.01')}/landed_changes.parquet")
    path = f"{scratch}/model"
    train_bot_model(landed, path, *TRAIN_DAYS)
    scored = score_days(spark, landed, path, TEST_DAYS).cache()
    assert scored.count() == scored.select("meta_id").distinct().count() > 0
    assert scored.where(~F.col("p_bot").between(0, 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_bot", labelCol="label").evaluate(
        scored.withColumn("label", F.col("label").cast("double"))
    )
    assert auc >= 0.9
    again = score_days(spark, landed, path, TEST_DAYS)
    assert again.exceptAll(scored).count() == 0
