"""A fixed-size table of approximate hash frequencies across a DataFrame."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from tillstream.llm.documents import Batches, map_batches
from tillstream.session import parallelism

PARTIAL_COUNTS_SCHEMA = "stripe bigint, data binary"

_SLOT_BITS = 22
_NUM_STRIPES = 32
_SHAPE = (_NUM_STRIPES, 2**_SLOT_BITS // _NUM_STRIPES)
_LEVELS_PER_DOUBLING = 4
_ENTRY_DTYPE = np.dtype([("slot", "<u4"), ("count", "<i8")])


class PartialCounts:
    """Per-task hash counts, serialized as one row per non-empty stripe of slots."""

    def __init__(self, partial_counts: Batches = ()):
        self._totals = np.zeros(_SHAPE, np.int64)
        for batch in partial_counts:
            for stripe, data in zip(*batch.to_pydict().values()):
                entries = np.frombuffer(data, _ENTRY_DTYPE)
                self._totals[stripe, entries["slot"]] += entries["count"]

    def add(self, hashes: np.ndarray) -> None:
        np.add.at(self._totals.ravel(), _hashes_to_slots(hashes), 1)

    def partial_counts(self) -> Batches:
        for stripe, counts in enumerate(self._totals):
            if len(used_slots := np.flatnonzero(counts > 0)):
                yield _serialize_stripe(
                    stripe,
                    np.rec.fromarrays(
                        [used_slots, counts[used_slots]], dtype=_ENTRY_DTYPE
                    ),
                )

    def levels(self) -> Batches:
        for stripe, counts in enumerate(self._totals):
            if counts.any():
                yield _serialize_stripe(
                    stripe,
                    np.ceil(_LEVELS_PER_DOUBLING * np.log2(1 + counts)).astype("u1"),
                )


@dataclass(frozen=True)
class HashCounts:
    """Log-scaled counts in a fixed 4 MiB table. Counts of hashes that collide in a slot are summed.

    A level therefore never underestimates, and 0 guarantees that the hash did not occur.
    """

    levels: np.ndarray

    @classmethod
    def of(cls, partial_df: DataFrame) -> Self:
        """Sum the partial counts of all tasks, using tree aggregation to limit fan-in per task."""
        num_groups = parallelism(partial_df.sparkSession)
        while (num_groups := num_groups // _NUM_STRIPES) > 1:
            salt = pmod(xxhash64("data"), lit(num_groups))
            salted_df = partial_df.repartition(
                _NUM_STRIPES * num_groups, "stripe", salt
            )
            partial_df = map_batches(
                salted_df,
                lambda batches: PartialCounts(batches).partial_counts(),
                PARTIAL_COUNTS_SCHEMA,
            )

        by_stripe_df = partial_df.repartition(_NUM_STRIPES, "stripe")
        levels_df = map_batches(
            by_stripe_df,
            lambda batches: PartialCounts(batches).levels(),
            PARTIAL_COUNTS_SCHEMA,
        )
        levels = np.zeros(_SHAPE, np.uint8)
        for stripe, data in levels_df.collect():
            levels[stripe] = np.frombuffer(data, np.uint8)
        return cls(levels.ravel())

    def __getitem__(self, hashes: np.ndarray) -> np.ndarray:
        return self.levels[_hashes_to_slots(hashes)]


def _hashes_to_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 64 - _SLOT_BITS).astype(np.int64)


def _serialize_stripe(stripe: int, values: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"stripe": [stripe], "data": [values.tobytes()]})
