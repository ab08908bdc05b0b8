"""The daily refresh: one run after the other in the same folder."""

import tempfile

from vitrine.plans.refresh import daily_refresh


def test_second_run_over_unchanged_input_loads_nothing(spark, sf_dir):
    out = tempfile.mkdtemp(prefix="vitrine-refresh-")
    first, second = ({(r.step, r.table_name): r.n_rows for r in daily_refresh(spark, sf_dir, out).collect()} for _ in range(2))
    pending = {k for k in first if k[0] == "pending"}
    assert all(first[k] for k in pending) and not any(second[k] for k in pending)
    changing = pending | {("competitors", "search_misses")}
    assert {k: n for k, n in first.items() if k not in changing} == {k: n for k, n in second.items() if k not in changing}
    assert second["competitors", "search_misses"] <= first["competitors", "search_misses"]
