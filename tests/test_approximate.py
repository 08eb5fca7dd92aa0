"""Approximate summaries against exact answers computed independently."""

import math
from collections import defaultdict

import pytest

from epiframe.plans import analytics, audits

from .compare import duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_distinct_country_estimates_within_error(spark, request, which):
    folder = request.getfixturevalue(which)
    exact = dict(duck(folder).execute(audits.EXACT_DISTINCT_COUNTRIES_PER_WEEK_SQL).fetchall())
    got = {r.year_week: r.countries_estimate for r in audits.approx_distinct_countries_per_week(spark, folder).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[w] - exact[w]) / exact[w] for w in exact]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_rate_quantiles_within_rank_error(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = duck(folder).execute(
        """SELECT f.year_week, f.cumulative_count::DOUBLE / NULLIF(d.population, 0)::DOUBLE * 100000 AS r
           FROM case_weeks f JOIN country_profiles d ON trim(f.country, ' ') = trim(d.country, ' ')
           WHERE f.year_week IS NOT NULL"""
    ).fetchall()
    values = defaultdict(list)
    for week, rate in rows:
        if rate is not None:
            values[week].append(rate)
    got = {r.year_week: r for r in analytics.approx_rate_quantiles_by_week(spark, folder).collect()}
    assert set(got) == set(values)
    for week, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[week].n == n
        slack = max(1, 0.01 * n)
        for q, v in ((0.5, got[week].p50), (0.9, got[week].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vs) if math.isclose(x, v, rel_tol=1e-12, abs_tol=0.0)]
            assert ranks, (week, q, v)
            assert min(abs(rk - target) for rk in ranks) <= slack, (week, q)
