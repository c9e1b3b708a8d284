"""Physical plans of the analyses: no cartesian products, nested-loop joins
or Python evaluation, and a pushed date-key range on sales scans wherever
the analysis picks days of the calendar."""

import contextlib
import io
import re

import pytest

from aislewise.plans.catalog import ANALYSES

FORBIDDEN = re.compile(r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|ArrowEvalPython")
SALES_SCAN = re.compile(r"Location: InMemoryFileIndex \[[^\]\n]*?(store_sales|catalog_sales|web_sales)\.parquet\]\n"
                        r"PushedFilters: \[([^\n]*)\]")
_PLANS = {}


def _plan(spark, root, name):
    if name not in _PLANS:
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            ANALYSES[name][0](spark, root).explain("formatted")
        _PLANS[name] = out.getvalue()
    return _PLANS[name]


@pytest.mark.parametrize("name", sorted(ANALYSES))
def test_plan_shape(spark, sf001, name):
    plan = _plan(spark, sf001, name)
    assert not FORBIDDEN.search(plan), FORBIDDEN.findall(plan)


def test_date_ranges_reach_sales_scans(spark, sf001):
    dated = [name for name in sorted(ANALYSES)
             if any("GreaterThanOrEqual(" in pushed and "_date_sk" in pushed
                    for _, pushed in SALES_SCAN.findall(_plan(spark, sf001, name)))]
    assert len(dated) >= 40, dated
