"""A changelog of record versions that later arrivals can supersede."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, stack, struct
from pyspark.sql.types import StructType

from tillstream.functions.numbers import extract_serial_number
from tillstream.schemas import INT, extend
from tillstream.sinks.tables import AppendTable


class VersionLedger:
    """Converts resends and corrections into signed changelog entries for incremental aggregation.

    A version is recorded with ``sign`` +1 when it becomes the latest for its ``key`` according to
    ``order``, and retracted with -1 when it is superseded. Both entries have the same values, so
    the entries in any group net to exactly its current records, even after a correction has moved
    a record to another group.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: str,
        order: Sequence[str],
    ):
        self.key = key
        self.fields = [
            *order,
            *(name for name in schema.names if name not in (key, *order)),
        ]
        self.entries = AppendTable(
            spark, path, extend(schema, sign=INT), extract_serial_number(key)
        )

    def enter(self, versions: DataFrame, batch_id: int) -> DataFrame:
        """Record a batch idempotently and return its entries. A retry returns the same entries."""
        history = self.entries.lookup(versions.select(self.key), before=batch_id)
        version = struct(*self.fields)
        latest_versions = (
            versions.select(self.key, version.alias("offered"))
            .unionByName(
                history.select(self.key, version.alias("held")),
                allowMissingColumns=True,
            )
            .groupBy(self.key)
            .agg(F.max("offered").alias("offered"), F.max("held").alias("held"))
        )
        signed = stack(lit(2), lit(1), "offered", lit(-1), "held").alias(
            "sign", "version"
        )
        entries = (
            latest_versions.where(col("held").isNull() | (col("offered") > col("held")))
            .select(self.key, signed)
            .where(col("version").isNotNull())
        )
        self.entries.append(entries.select(self.key, "sign", "version.*"), batch_id)
        return self.entries.read_batch(batch_id)
