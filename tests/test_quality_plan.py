"""The quality summary passes over the trades once, whatever share of them is corrected."""

from eventide.plans import enrichment


def test_answers_are_computed_once(spark, data_root):
    summary = enrichment.enrichment_quality_by_customer(spark, f"{data_root}/sf0.001")
    plan = summary._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 1
