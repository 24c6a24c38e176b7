"""Plans that must not move rows more often than needed."""

from blotter.plans.audits import resend_conflicts


def test_resent_incidents_are_shuffled_once(spark, small_dir):
    plan = resend_conflicts(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
