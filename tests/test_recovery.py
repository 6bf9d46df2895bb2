"""Check that results can be recomputed after all executor state is lost."""

import pytest

from plantlake.jobs import JOBS
from tests.support import assert_matches_sql, simulate_executor_loss


@pytest.mark.parametrize(
    "name", ["frequent_door_routes", "batch_float", "shared_card_groups"]
)
def test_result_is_recomputed_from_inputs_and_checkpoints(
    spark, tiny_dir, as_if_huge, name
):
    result = JOBS[name](spark, tiny_dir)
    result.toArrow()
    simulate_executor_loss(spark)
    assert_matches_sql(result, name, tiny_dir)
