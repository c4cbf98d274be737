"""Running Python over texts with a bounded working set."""

import string
from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SHARD_BYTES = 4 * 2**20

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


def normalize_text(text: str) -> str:
    """The words of a text, case-folded, without ASCII punctuation and one space apart."""
    return b" ".join(
        text.casefold().encode().translate(_PUNCTUATION_TO_SPACE).split()
    ).decode()


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _iter_shards(rows: pa.Array) -> Iterator[pa.Array]:
    if len(rows) > 1 and rows.nbytes > SHARD_BYTES:
        half = len(rows) // 2
        yield from _iter_shards(rows[:half])
        yield from _iter_shards(rows[half:])
    else:
        yield rows


def map_shards(
    function: Callable[..., Sequence], result_type: str, *columns: Column
) -> Column:
    """A column computed a shard at a time: ``SHARD_BYTES`` of rows, or one longer row.

    ``function`` gets a list of values per column and returns a result per row.
    """
    declared = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(declared)

    def by_shard(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for shard in chain.from_iterable(map(_iter_shards, batches)):
            values = (column.to_pylist() for column in shard.flatten())
            yield pa.array(function(*values), arrow_type)

    arguments = struct(*(column.alias(f"value{n}") for n, column in enumerate(columns)))
    # The mark keeps the optimizer from copying the call into every filter that reads its result.
    return arrow_udf(by_shard, declared).asNondeterministic()(arguments)


def map_values(function: Callable, result_type: str, *columns: Column) -> Column:
    """A column of ``function`` applied to each row's values."""
    return map_shards(lambda *shard: list(map(function, *shard)), result_type, *columns)
