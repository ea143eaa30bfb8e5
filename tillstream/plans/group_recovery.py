"""Recovery of one consumer group on one topic: resetting offsets and consuming records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, octet_length

from tillstream.functions.numbers import total
from tillstream.plans.consumer_groups import (
    CONSUMER_KEY,
    PARTITION_KEY,
    committed_positions,
    log_offset_ranges,
    read_records_and_commits,
    records_from_positions,
    filter_by_group_and_topic,
    clamp_to_log_range,
)
from tillstream.registry import query
from tillstream.schemas import (
    INT,
    LONG,
    STRING,
    TOPIC_RECORD_SCHEMA,
    extend,
    struct_schema,
)
from tillstream.sinks.tables import AppendTable
from tillstream.workspace import materialize, new_path

_POSITION_SCHEMA = struct_schema(
    group_name=STRING, topic=STRING, partition_id=LONG, position=LONG
)


class GroupRecovery:
    """Track a group's positions and consumed records for a topic in a dedicated directory.

    Initial positions come from the commit log, which is never modified. Every reset and run
    checkpoints the positions, so a reopened recovery resumes from the latest checkpoint.
    """

    def __init__(
        self,
        records: DataFrame,
        commits: DataFrame,
        group: str,
        topic: str,
        state_dir: str,
    ):
        spark = records.sparkSession
        self.records, self.commits = filter_by_group_and_topic(
            records, commits, group, topic
        )
        self.logs = materialize(
            log_offset_ranges(self.records).withColumn("group_name", lit(group))
        )
        self.moves = AppendTable(spark, f"{state_dir}/positions", _POSITION_SCHEMA)
        self.delivered = AppendTable(
            spark, f"{state_dir}/delivered", extend(TOPIC_RECORD_SCHEMA, run_no=INT)
        )

    def lag(self) -> DataFrame:
        """Return the offset range, current ``position`` and ``lag`` of each non-empty partition."""
        batch_ids = self.moves.batches()
        positions = (
            self.moves.read_batch(batch_ids[-1])
            if batch_ids
            else committed_positions(self.commits)
        )
        position = coalesce("position", "first_offset")
        return self.logs.join(positions, CONSUMER_KEY, "left").withColumns(
            {"position": position, "lag": col("end_offset") - position}
        )

    def reset_to_earliest(self) -> None:
        self._move_to(col("first_offset"))

    def shift(self, delta: int) -> None:
        """Shift every position by ``delta`` offsets, clamped to the retained offset range."""
        self._move_to(clamp_to_log_range(col("position") + delta))

    def consume(self, run_no: int) -> None:
        """Deliver all unread records, once per ``run_no``, then commit the end offsets."""
        unread = records_from_positions(
            self.records, self.lag().select(*PARTITION_KEY, "position", "end_offset")
        )
        # A live topic may have received new records since the end offsets were captured.
        unread = unread.where(col("msg_offset") < col("end_offset"))
        self.delivered.append(unread.withColumn("run_no", lit(run_no)), run_no)
        self._move_to(col("end_offset"))

    def _move_to(self, position: Column) -> None:
        self.moves.append(
            self.lag().withColumn("position", position), len(self.moves.batches())
        )


@query
def group_reset_and_consume(
    spark: SparkSession,
    data_dir: str,
    group: str = "atm-app",
    topic: str = "bankbranch",
    shift: int = -2,
) -> DataFrame:
    """Run a recovery drill for one group: catch up, replay from earliest, then rewind and replay."""
    records, commits = read_records_and_commits(spark, data_dir)
    recovery = GroupRecovery(
        records, commits, group, topic, new_path(spark, "group-recovery")
    )

    def run_consumer(run_no: int) -> DataFrame:
        initial_lag = recovery.lag().select(
            lit(run_no), "partition_id", "position", "lag"
        )
        recovery.consume(run_no)
        return initial_lag.toDF("run_no", "partition_id", "start_offset", "lag")

    start_offsets = run_consumer(1)
    recovery.reset_to_earliest()
    start_offsets = start_offsets.union(run_consumer(2))
    recovery.shift(shift)
    start_offsets = start_offsets.union(run_consumer(3))

    keys = ["run_no", "partition_id"]
    value_bytes = total(octet_length("msg_value"))
    per_run = recovery.delivered.read().groupBy(*keys)
    delivery_stats = per_run.agg(
        count("*").alias("records"), value_bytes.alias("value_bytes")
    )
    return start_offsets.join(delivery_stats, keys, "left").fillna(0)
