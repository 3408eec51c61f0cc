"""The vessel state table: reference SQL agreement, any merge order, idempotent reruns."""

import tempfile

from tests.oracle import assert_same, duck, rows_of
from wakeline.plans import state
from wakeline.plans.state_oracle import DAILY_VESSEL_STATE_MERGE_SQL
from wakeline.sources.tables import read_positions


def test_state_matches_sql(spark, sf001):
    assert_same(state.daily_vessel_state_merge(spark, sf001), duck(sf001), DAILY_VESSEL_STATE_MERGE_SQL)


def test_merge_order_and_reruns_do_not_matter(spark, sf0001):
    positions = read_positions(spark, sf0001)
    names = sorted(r[0] for r in positions.select("source_file").distinct().collect())
    one_shot = tempfile.mkdtemp(prefix="wakeline-state-")
    assert state.merge_exports(positions, one_shot) == len(names)
    piecewise = tempfile.mkdtemp(prefix="wakeline-state-")
    for name in reversed(names):
        state.merge_exports(positions, piecewise, [name])
    assert state.merge_exports(positions, piecewise, names[:2]) == 0
    assert rows_of(state.read_state(spark, piecewise)) == rows_of(state.read_state(spark, one_shot))
