"""Parallel reads and writes of SQL database tables over JDBC."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.schemas import INPUT_SCHEMAS

# Older databases misspell this column.
_LEGACY_COLUMNS = {"capital_surpolus": "capital_surplus"}


@dataclass(frozen=True)
class Database:
    """A JDBC URL and its connection properties. The JDBC driver must be on the classpath.

    ``tables`` maps input table names to their names in the database. Set ``id_column`` if all
    tables use the same primary key column name, such as ``id``.
    """

    url: str
    tables: Mapping[str, str]
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    id_column: str | None = None
    connections: int = 16
    batch_size: int = 10_000

    def read_table(self, spark: SparkSession, name: str) -> DataFrame:
        """Read input table ``name`` with its declared schema, using one ID range per connection."""
        schema = INPUT_SCHEMAS[name]
        table = self.tables[name]
        id_column = self.id_column or schema.names[0]
        properties = dict(self.properties)
        bounds_query = f"(SELECT min({id_column}) AS low, max({id_column}) AS high FROM {table}) bounds"
        min_id, max_id = spark.read.jdbc(
            self.url, bounds_query, properties=properties
        ).first()
        df = spark.read.jdbc(
            self.url,
            table,
            column=id_column,
            lowerBound=min_id or 0,
            upperBound=(max_id or 0) + 1,
            numPartitions=self.connections,
            properties={"fetchsize": str(self.batch_size), **properties},
        )
        renamed_df = df.withColumnsRenamed(
            {id_column: schema.names[0], **_LEGACY_COLUMNS}
        )
        return renamed_df.select(
            *(F.col(column.name).cast(column.dataType) for column in schema)
        )

    def write_table(self, df: DataFrame, table: str) -> None:
        """Write ``df`` to a new table in batches. If the table exists, fail without modifying it.

        JDBC commits per task, so verify the row count before swapping the new table in.
        """
        writer = df.write.options(
            numPartitions=self.connections, batchsize=self.batch_size
        )
        writer.jdbc(
            self.url, table, mode="errorifexists", properties=dict(self.properties)
        )
