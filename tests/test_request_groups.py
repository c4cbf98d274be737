import random
from datetime import datetime

import pytest

from opstally.operators.assignment.groups import build_request_groups
from opstally.queries.assignment_sql import INDEPENDENT_REQUEST_GROUPS
from opstally.sources.tables import read_table
from tests.support import assert_matches_sql, write_tables


@pytest.mark.parametrize("max_links_per_task", [20, 1_000_000])
def test_groups_match_transitive_closure_for_chains_hubs_and_isolated_nodes(
    spark, tmp_path, max_links_per_task
):
    rng = random.Random(1)
    monday = datetime(2024, 10, 21, 23, 59)
    tuesday = datetime(2024, 10, 22)
    request_specs = [
        *((f"chain{link // 2}", monday, [(link + 1) // 2]) for link in range(300)),
        *((f"hub{spoke}", tuesday, [1, 1, None]) for spoke in range(100)),
        *((f"sparse{n}", tuesday, rng.sample(range(10, 400), 2)) for n in range(150)),
        *(
            (f"loner{n}", monday, managers)
            for n, managers in enumerate([None, [], [None], [None]])
        ),
    ]
    ids = rng.sample(range(-(2**61), 2**61), len(request_specs))
    requests = [
        (request_id, *spec, None, f"team{request_id % 3}")
        for request_id, spec in zip(ids, request_specs)
    ]
    data_dir = write_tables(tmp_path, deal_requests=requests + requests[::7])

    groups_df = build_request_groups(
        read_table(spark, data_dir, "deal_requests"), max_links_per_task
    )

    assert_matches_sql(groups_df, INDEPENDENT_REQUEST_GROUPS, data_dir)
    assert groups_df.filter("group_size = 300").count() == 300
