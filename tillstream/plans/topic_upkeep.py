"""Topic monitoring and maintenance: partition skew, hot keys and log compaction."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    col,
    count,
    count_if,
    explode,
    lit,
    max_by,
    octet_length,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    when,
)

from tillstream.functions.numbers import floor_div, total
from tillstream.operators.sketches import heavy_hitters
from tillstream.plans.consumer_groups import PARTITION_KEY
from tillstream.registry import query
from tillstream.schemas import TOPIC_RECORD_SCHEMA
from tillstream.sinks.files import write_table
from tillstream.sources.tables import read_table
from tillstream.workspace import new_path

_OFFSETS_PER_WORD = 63


def profile_partitions(records: DataFrame) -> DataFrame:
    """Compute each partition's size, offset range, gaps and share of its topic in a single scan.

    Gaps are counted with a bitmap to avoid a sort. Each 64-bit word holds 63 offsets in its upper
    bits, and its lowest bit marks whether the preceding offset exists. A run of consecutive offsets
    starts at each set upper bit whose next lower bit is unset; gaps equal runs minus one.
    """
    offset = col("msg_offset")
    offset_bit = _shift_left(lit(1).cast("bigint"), pmod(offset, _OFFSETS_PER_WORD) + 1)
    sum_cols = ["records", "tombstones", "null_keys", "value_bytes"]
    bitmap_words = records.groupBy(
        *PARTITION_KEY, floor_div(offset, _OFFSETS_PER_WORD).alias("word")
    ).agg(
        bit_or(offset_bit).alias("bits"),
        F.min(offset).alias("first_offset"),
        (F.max(offset) + 1).alias("end_offset"),
        count("*").alias("records"),
        count_if(col("msg_value").isNull()).alias("tombstones"),
        count_if(col("msg_key").isNull()).alias("null_keys"),
        total(octet_length("msg_value")).alias("value_bytes"),
    )
    agg_exprs = [
        F.min("first_offset").alias("first_offset"),
        F.max("end_offset").alias("end_offset"),
        *(F.sum(name).alias(name) for name in sum_cols),
    ]

    # If a word's top (sign) bit is set, emit a carry row that sets the next word's lowest bit.
    carry = col("carry")
    words_with_carry = (
        bitmap_words.withColumn(
            "carry", explode(sequence(lit(0), (col("bits") < 0).cast("int")))
        )
        .withColumns({name: col(name) * (1 - carry) for name in sum_cols})
        .groupBy(*PARTITION_KEY, col("word") + carry)
        .agg(
            bit_or(when(carry == 0, col("bits")).otherwise(1)).alias("bits"), *agg_exprs
        )
    )
    run_starts = shiftrightunsigned("bits", 1).bitwiseAND(bitwise_not("bits"))
    partition_stats = words_with_carry.groupBy(*PARTITION_KEY).agg(
        (F.sum(bit_count(run_starts)) - 1).alias("gaps"), *agg_exprs
    )
    topic_total = F.sum("records").over(Window.partitionBy("topic"))
    return partition_stats.select(
        *PARTITION_KEY,
        "records",
        "first_offset",
        "end_offset",
        (col("end_offset") - col("first_offset") - col("records")).alias(
            "missing_offsets"
        ),
        "gaps",
        "tombstones",
        "null_keys",
        "value_bytes",
        (col("records") / topic_total).alias("topic_share"),
    )


def _shift_left(value: Column, num_bits: Column) -> Column:
    return call_function("shiftleft", value, num_bits.cast("int"))


def compact_keys(records: DataFrame) -> DataFrame:
    """Return the latest record for each key in each partition, with its number of ``versions``.

    Keys whose latest record is a tombstone (null value) are dropped, as are unkeyed records.
    """
    key_cols = [*PARTITION_KEY, "msg_key"]
    payload = struct(
        *(name for name in TOPIC_RECORD_SCHEMA.names if name not in key_cols)
    )
    return (
        records.where(col("msg_key").isNotNull())
        .groupBy(*key_cols)
        .agg(max_by(payload, "msg_offset").alias("last"), count("*").alias("versions"))
        .select(*key_cols, "last.*", "versions")
        .where(col("msg_value").isNotNull())
        .select(*TOPIC_RECORD_SCHEMA.names, "versions")
    )


def hot_keys(records: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Estimate counts of keys reaching ``min_share`` of a topic's keyed records, in bounded memory."""
    keyed_records = records.where(col("msg_key").isNotNull())
    keys = keyed_records.select("topic", F.hex("msg_key").alias("key_hex"))
    estimates = heavy_hitters(keys, ["topic"], "key_hex", min_share)
    return estimates.withColumnRenamed("row_count", "keyed_records")


@query
def topic_partition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, offset range, gaps and topic share of every partition."""
    return profile_partitions(read_table(spark, data_dir, "topic_records"))


@query
def topic_key_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest record per non-deleted key, and return them with hex keys and values."""
    compacted = compact_keys(read_table(spark, data_dir, "topic_records"))
    return write_table(compacted, new_path(spark, "compacted-topics")).select(
        *PARTITION_KEY,
        F.hex("msg_key").alias("key_hex"),
        "msg_offset",
        F.hex("msg_value").alias("value_hex"),
        "versions",
    )


@query
def topic_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message keys that account for at least 1% of their topic's keyed records."""
    return hot_keys(read_table(spark, data_dir, "topic_records"))
