"""Plan shape of the core jobs: JVM-only, one scan of each record table."""

import pytest

from crawltally.plans import pages as P
from crawltally.plans import wat as WP

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [P.extract_mentions, P.join_pages, P.pages_by_month, P.target_totals,
                                 WP.label_detail, WP.label_report, WP.line_stats])
def test_core_jobs_stay_in_the_jvm_and_scan_once(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)
    assert plan.count("wet_records.parquet") <= 1
    assert plan.count("wat_records.parquet") <= 1


def test_text_work_is_not_pushed_into_the_scan_filter(spark, sf001):
    plan = _plan(P.keep_mentioned(spark, sf001))
    # The alias replacements appear once: in the generator, not also in a filter.
    assert plan.count("photovoltaic, )") == 1
