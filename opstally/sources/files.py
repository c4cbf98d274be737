"""Readers and writers for spreadsheet exports (CSV) and deal documents (JSON Lines)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from opstally.sources.catalog import quote_name

# Spreadsheets escape quotes by doubling them, and whitespace in a cell is significant.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_DEAL_DOCUMENT_SCHEMA = (
    "_id string, status string, deal_owner string, transaction_ids array<string>"
)


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files to a new folder, each with a header row and nulls as empty fields."""
    df.write.options(**_CSV_OPTIONS).csv(path)


def read_csv(
    spark: SparkSession, path: str, multiline_cells: bool = False
) -> DataFrame:
    """Read CSV with a header row and infer the schema.

    Integer columns are cast to bigint and all-null columns to double, keeping the schema stable as
    data is added to a sheet. Files read with ``multiline_cells`` are not splittable across tasks.
    """
    df = spark.read.options(**_CSV_OPTIONS).csv(
        path, inferSchema=True, multiLine=multiline_cells
    )
    dtypes = dict(df.dtypes)
    casts = {name: "bigint" for name, dtype in dtypes.items() if dtype == "int"}
    string_columns = [name for name, dtype in dtypes.items() if dtype == "string"]
    if string_columns:
        non_null_counts = df.agg(
            *(F.count(quote_name(name)) for name in string_columns)
        ).first()
        casts |= {
            name: "double"
            for name, count in zip(string_columns, non_null_counts)
            if count == 0
        }
    return df.withColumns(
        {name: col(quote_name(name)).cast(dtype) for name, dtype in casts.items()}
    )


def write_deal_documents(deals: DataFrame, path: str) -> None:
    """Write deals to a new folder as JSON Lines, keyed by ``_id`` and omitting null fields."""
    deals.withColumnRenamed("deal_id", "_id").write.json(path, ignoreNullFields=True)


def read_deal_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read exported deal documents as a ``crm_deals`` table, failing on malformed records."""
    documents = spark.read.schema(_DEAL_DOCUMENT_SCHEMA).json(path, mode="FAILFAST")
    return documents.withColumnRenamed("_id", "deal_id")
