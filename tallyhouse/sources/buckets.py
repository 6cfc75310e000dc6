"""Read and write Parquet tables partitioned by day and bucketed by key.

Day filters benefit from partition pruning, and joins on the bucket key do not shuffle the table.
Spark keeps bucketing metadata only in its catalog, so each path is registered as an external table.
"""

from collections.abc import Sequence
from hashlib import sha256
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.schemas import Columns, to_ddl
from tallyhouse.sources.files import Files

DAY_COLUMN = "row_day"


def write_bucketed(
    rows: DataFrame, path: str, time: str, key: Sequence[str], n_buckets: int
) -> None:
    """Write rows to a new directory, with one file per bucket for each day of the `time` column."""
    path = Files(rows.sparkSession, path).absolute(path)
    repartitioned_df = rows.withColumn(DAY_COLUMN, col(time).cast("date")).repartition(
        n_buckets, *key
    )
    writer = (
        repartitioned_df.write.partitionBy(DAY_COLUMN)
        .bucketBy(n_buckets, *key)
        .sortBy(time)
    )
    writer.saveAsTable(_table_name(path), "parquet", path=path)


def read_bucketed(
    spark: SparkSession, path: str, columns: Columns, key: Sequence[str], n_buckets: int
) -> DataFrame:
    """Read a bucketed table, including `DAY_COLUMN`, registering it in the catalog if needed."""
    path = Files(spark, path).absolute(path)
    table_name = _table_name(path)
    if not spark.catalog.tableExists(table_name):
        # Recover partitions under a temporary name so that readers never see an incomplete table.
        temp_name = f"{table_name}_{uuid4().hex}"
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE {temp_name} ({to_ddl(columns)}, {DAY_COLUMN} date) USING parquet "
            f"PARTITIONED BY ({DAY_COLUMN}) CLUSTERED BY ({', '.join(key)}) INTO {n_buckets} BUCKETS "
            f"LOCATION '{location}'"
        )
        spark.catalog.recoverPartitions(temp_name)
        try:
            spark.sql(f"ALTER TABLE {temp_name} RENAME TO {table_name}")
        except AnalysisException as exc:
            if exc.getCondition() != "TABLE_OR_VIEW_ALREADY_EXISTS":
                raise
    return spark.table(table_name)


def _table_name(path: str) -> str:
    return f"tallyhouse_{sha256(path.encode()).hexdigest()[:24]}"
