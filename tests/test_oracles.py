"""The core swipe jobs against DuckDB SQL stating their results."""

import pytest

from seqwatch.plans import oracle, swipes
from tests.helpers import duck, rows_of

JOBS = [
    (swipes.exit_outcomes, oracle.EXIT_OUTCOMES_SQL),
    (swipes.exit_timeouts, oracle.EXIT_TIMEOUTS_SQL),
    (swipes.overdue_returns, oracle.OVERDUE_RETURNS_SQL),
    (swipes.late_returns, oracle.LATE_RETURNS_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert rows_of(job(spark, base)) == duck(base, sql)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_shared_card_activity_matches_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert rows_of(swipes.shared_card_activity(spark, base)) == duck(
        base, oracle.SHARED_CARD_ACTIVITY_SQL
    )


def test_shared_card_activity_slices_match_sql(spark, odd):
    # Tiny slices, so the shared keys are cut into many of them.
    got = swipes.shared_card_activity(spark, odd, min_share=0.001, slice_rows=50, max_slices=1000)
    want = duck(odd, oracle.shared_card_activity_sql(0.001, 50, 1000))
    assert rows_of(got) == want
    assert max(r[-1] for r in want) > 1
