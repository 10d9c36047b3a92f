"""Physical plans: pushed-down scans, one parse per stage, no Python in the conversion path."""

import contextlib
import io
import re

from fixtures import doc, message, write_folder
from xmlflux.plans import queries as q
from xmlflux.plans.runs import run_job


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_conversion_plan(spark, tmp_path):
    folder = write_folder(spark, str(tmp_path), [message("in.a", 0, 1, "k", doc("a"))])
    for df in (run_job(spark, folder, "t-convert").published(), q.output_records(spark, folder, "t-convert"),
               q.dead_letter_records(spark, folder, "t-convert")):
        plan = _plan(df)
        for fn in ("xmlflux_validate(", "xmlflux_transform(", "xmlflux_flatten("):
            assert plan.count(fn) <= 1, fn
        assert "PushedFilters: [In(topic, [in.a,in.b])]" in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        # no shuffle before the parse except spreading a tiny input; one for de-duplication
        assert len(re.findall(r"Exchange hashpartitioning", plan)) <= 1
