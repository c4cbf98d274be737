"""Sequential request processing, the only assignment step that cannot be written declaratively.

The input has two row types, each keyed by the ``arrival`` of a request for a deal:

* an *offer* is a candidate, with the rule columns and the ``day_load`` from outside this pass;
* a *release* subtracts ``released`` organizations from an account's load at that point.

Either type also reverts any earlier pick this pass made for the same deal.
"""

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, groupby
from operator import attrgetter

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_first, coalesce, col, lit
from pyspark.sql.types import StructType

from opstally.operators.assignment.rules import HEADROOM_COLUMNS

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PICK_SCHEMA = "request_id bigint, manager_id bigint, score int, today_orgs double, survivors bigint"
_PICKS_PER_BATCH = 10_000


def _score(offer: tuple, load: float) -> int:
    """Compute :func:`opstally.operators.assignment.rules.score` in plain Python."""
    return (
        (load <= offer.start_month_room) << 4
        | (load <= offer.end_month_room) << 3
        | (load <= offer.total_room) << 2
        | (load <= offer.daily_room) << 1
        | offer.is_novice
    )


def _pick_sequentially(steps: Iterable[tuple]) -> Iterator[tuple]:
    """Yield the top-scoring candidate for each request, updating loads after each pick.

    A request's releases must come first, followed by its offers in ``draw`` order, because ties go
    to the first offer.
    """
    load_deltas = defaultdict(int)
    assignments = {}
    for (request_id, deal_id), rows in groupby(
        steps, attrgetter("request_id", "deal_id")
    ):
        if deal_id in assignments:
            holder_id, orgs = assignments.pop(deal_id)
            load_deltas[holder_id] -= orgs
        best_offer = None
        best_score = -1
        survivor_count = 0
        for row in rows:
            if not row.is_offer:
                load_deltas[row.account_id] -= row.orgs
            elif (
                score := _score(row, row.day_load + load_deltas[row.account_id])
            ) > best_score:
                best_offer = row
                best_score = score
                survivor_count = 1
            elif score == best_score:
                survivor_count += 1
        if best_offer is not None:
            load = best_offer.day_load + load_deltas[best_offer.account_id]
            load_deltas[best_offer.account_id] += best_offer.orgs
            assignments[deal_id] = best_offer.account_id, best_offer.orgs
            yield request_id, best_offer.account_id, best_score, load, survivor_count


def take_turns(steps: DataFrame, keys: Sequence[str], num_partitions: int) -> DataFrame:
    """Pick a manager for every request, processing each ``keys`` group in arrival order.

    Spark sorts each partition and streams its rows through ``mapInPandas``. Task state is limited
    to one load per manager and one pick per deal in the current group. Callers must bound the
    group size.
    """
    get_group_key = attrgetter(*keys)
    columns = StructType.fromDDL(PICK_SCHEMA).names

    def assign_partition(pdfs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for pdf in pdfs for row in pdf.itertuples(index=False))
        picks = (
            pick
            for _, group in groupby(rows, get_group_key)
            for pick in _pick_sequentially(group)
        )
        for batch in batched(picks, _PICKS_PER_BATCH):
            yield pd.DataFrame(batch, columns=columns)

    return (
        steps.repartition(num_partitions, *keys)
        .sortWithinPartitions(*keys, "arrival", asc_nulls_first("draw"))
        .select(
            *keys,
            "arrival.request_id",
            "deal_id",
            col("draw").isNotNull().alias("is_offer"),
            # Fill nulls, or pandas would convert these to doubles and round large values.
            coalesce("account_id", lit(0)).alias("account_id"),
            coalesce("orgs_in_deal", "released").alias("orgs"),
            col("day_load").cast("double"),
            *HEADROOM_COLUMNS,
            "is_novice",
        )
        .mapInPandas(assign_partition, PICK_SCHEMA)
    )
