"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from opstally.sources.tables import table_path
from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"
BLANK_TEXTS = [None, "", " \t\r\n"]

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = """
    key row member first size count stays fingerprint score language licenses secrets spans mentions
    kind start end host path rule name word words token_ids held item_id edits label draw rank
    quality shard a.b""".split()


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return make_df(spark, DOCUMENT_SCHEMA, enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in _CONFLICTING_COLUMNS))


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ne su ta ri po en ul da ve"
) -> str:
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def generate_fragment_texts(
    seed: int, fragments: Iterable[str], count: int, longest: int = 14
) -> list[str]:
    """Concatenate random fragments to produce texts with adjacent or overlapping matches."""
    rng, fragments = random.Random(seed), list(fragments)
    return [
        "".join(rng.choices(fragments, k=rng.randint(1, longest))) for _ in range(count)
    ]


def read_column_by_id(data_dir: str, table: str, column: str) -> dict:
    """Read ``column`` from a sample table into a dict keyed by the table's first column."""
    arrow_table = pq.read_table(table_path(data_dir, table))
    return dict(zip(arrow_table.column(0).to_pylist(), arrow_table[column].to_pylist()))


def collect_in_id_order(df: DataFrame, column: str) -> list:
    return [value for _, value in sorted(df.select("doc_id", column).collect())]
