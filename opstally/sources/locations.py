"""Input tables identified by location strings, such as command-line arguments."""

from pyspark.sql import DataFrame, SparkSession

from opstally.sources.files import read_deal_documents, read_csv
from opstally.sources.warehouse import Warehouse

LOCATION_FORMATS = (
    "table:NAME, parquet:PATH, csv:PATH, documents:PATH or jdbc:URL#TABLE#SPLIT_COLUMN"
)

_JDBC_CONNECTIONS = 8


def read_location(spark: SparkSession, location: str) -> DataFrame:
    """Read the table at ``location``, which must match one of the ``LOCATION_FORMATS``."""
    match location.split(":", 1):
        case "table", name:
            return spark.table(name)
        case "parquet", path:
            return spark.read.parquet(path)
        case "csv", path:
            return read_csv(spark, path)
        case "documents", path:
            return read_deal_documents(spark, path)
        case "jdbc", jdbc_spec if jdbc_spec.count("#") >= 2:
            url, table, partition_column = location.rsplit("#", 2)
            return Warehouse(url).read(
                spark, table, partition_column, _JDBC_CONNECTIONS
            )
    raise ValueError(f"a location is {LOCATION_FORMATS}")
