"""Document fingerprints that identify which paragraphs differ between two versions.

A fingerprint is an invertible Bloom lookup table (IBLT; Goodrich and Mitzenmacher) of a text's
paragraph digests. Each digest is added to one cell in each of three rows; a cell stores a count,
the XOR of its digests and the XOR of their checksums. Subtracting two tables cancels the shared
paragraphs. The difference is decoded by peeling: a pure cell (one with a single digest) yields
that digest, and removing it from the table can make other cells pure.

All logic is row-level Spark SQL expressions, so there are no shuffles or Python UDFs.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    concat,
    conv,
    flatten,
    forall,
    least,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tillstream.llm.documents import column_named, let

_NUM_HASHES = 3
_GROWTH_FACTOR = 4
_MAX_WIDTH = 2**28
_PEELING_PASSES = 48
_CELL_TYPE = "struct<count: int, digest: bigint, checksum: int>"
_ENTRIES_TYPE = "array<struct<count: int, digest: bigint>>"
_DIFFERENCE_TYPE = (
    "struct<removed: array<bigint>, added: array<bigint>, likeness: double, cells: int>"
)


def compare_versions(
    docs: DataFrame,
    versions: Sequence[str] = (),
    width: int = 8,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``keep`` columns, text ``fingerprint``, and diffs against ``versions``.

    A fingerprint has three rows of ``width`` cells, each encoded as 32 hex digits. Null and blank
    texts have no paragraphs; paragraph order and duplicates are ignored. Each text column in
    ``versions`` produces a struct column of the same name, with:

    - ``fingerprint``: the fingerprint of that version.
    - ``removed``, ``added``: the sorted digests found only in the text or only in the version.
    - ``likeness``: the Jaccard similarity of the paragraph sets; 1 if both are empty.
    - ``cells``: the table size that decoded. If peeling fails, it is retried at 4x the size.

    These columns replace ``keep`` columns of the same name. Texts are never truncated, duplicate
    rows are preserved, and empty input gives empty output.
    """
    passthrough_cols = [
        column_named(n)
        for n in keep
        if n.lower() != "fingerprint" and n not in versions
    ]
    texts = array(*map(column_named, ["text", *versions]))
    sketches = col("sketches")
    version_sketches = F.slice("sketches", 2, len(versions))
    compared_df = docs.select(
        struct(*passthrough_cols).alias("kept"),
        transform(texts, lambda text: _build_sketch(text, width)).alias("sketches"),
    ).select(
        "kept",
        transform(sketches["cells"], _serialize).alias("prints"),
        transform(
            version_sketches, lambda sketch: _reconcile(sketches[0], sketch)
        ).alias("changes"),
    )
    fingerprints = col("prints")
    changes = col("changes")
    return compared_df.select(
        "kept.*",
        fingerprints[0].alias("fingerprint"),
        *(
            changes[i].withField("fingerprint", fingerprints[i + 1]).alias(version)
            for i, version in enumerate(versions)
        ),
    )


def paragraph_digests(text: Column) -> Column:
    """Return the distinct 64-bit digests of a text's paragraphs (its trimmed, non-blank lines)."""
    lines = split(coalesce(text, lit("")), "\n")
    trimmed = transform(lines, lambda line: btrim(line, lit(" \t\r")))
    return array_distinct(transform(array_remove(trimmed, ""), lambda p: xxhash64(p)))


def diff_fingerprints(old: Column, new: Column) -> Column:
    """Diff two texts using only their stored fingerprints; null if the diff is too large."""
    tables = transform(array(old, new), _deserialize)
    return when(F.length(old) == F.length(new), let(tables, _decode_difference))


def _build_sketch(text: Column, width: int) -> Column:
    """Build a struct of a text's IBLT ``cells`` and the ``digests`` needed for a wider table."""

    def build(digests: Column) -> Column:
        cells = _build_iblt(_make_entries(digests, 1), lit(width))
        return struct(digests.alias("digests"), cells.alias("cells"))

    return let(paragraph_digests(text), build)


def _serialize(cells: Column) -> Column:
    def encode_cell(cell: Column) -> Column:
        checksum = cell["checksum"].cast("bigint").bitwiseAND(2**32 - 1)
        fields = (cell["count"], 8), (cell["digest"], 16), (checksum, 8)
        return concat(*(lpad(F.hex(value), length, "0") for value, length in fields))

    return lower(array_join(transform(cells, encode_cell), ""))


def _deserialize(fingerprint: Column) -> Column:
    def decode_cell(hex_digits: Column) -> Column:
        count, digest, checksum = (
            conv(substring(hex_digits, start, length), 16, -10).cast("bigint")
            for start, length in ((1, 8), (9, 16), (25, 8))
        )
        return struct(count, digest, shiftright(shiftleft(checksum, 32), 32)).cast(
            _CELL_TYPE
        )

    return transform(regexp_extract_all(fingerprint, lit(".{32}"), 0), decode_cell)


def _reconcile(old: Column, new: Column) -> Column:
    """Diff two sketches, retrying with progressively wider tables if decoding fails."""
    sketches = array(old, new)

    def try_decode(result: Column, attempt: Column) -> Column:
        scaled_width = _width(old["cells"]) * F.pow(lit(_GROWTH_FACTOR), attempt)
        width = least(scaled_width, lit(_MAX_WIDTH)).cast("int")
        rebuilt = transform(
            sketches["digests"],
            lambda digests: _build_iblt(_make_entries(digests, 1), width),
        )
        tables = when(attempt == 0, sketches["cells"]).otherwise(rebuilt)
        return coalesce(result, let(tables, _decode_difference))

    attempts = sequence(lit(0), lit(_MAX_WIDTH.bit_length() // 2))
    return aggregate(attempts, lit(None).cast(_DIFFERENCE_TYPE), try_decode)


def _width(cells: Column) -> Column:
    return (size(cells) / _NUM_HASHES).cast("int")


def _make_entries(digests: Column, count: int) -> Column:
    return transform(
        digests, lambda d: struct(lit(count).alias("count"), d.alias("digest"))
    )


def _build_iblt(entries: Column, width: Column) -> Column:
    """Build the IBLT cells for the given ``(count, digest)`` entries.

    Entries are sorted by cell along with one sentinel per cell, then aggregated between consecutive
    sentinels. This is ``O(n log n)``, whereas filtering the entries per cell would be ``O(n^2)``.
    """

    def with_sort_key(cell_idx: Column, count: Column, digest: Column) -> Column:
        sort_key = (2 * cell_idx + F.abs(count)).cast("int")
        return struct(
            sort_key.alias("place"), count.alias("count"), digest.alias("digest")
        )

    def hash_into_row(row: int) -> Column:
        def assign_cell(entry: Column) -> Column:
            bucket = pmod(xxhash64(entry["digest"], lit(row), width), width)
            return with_sort_key(row * width + bucket, entry["count"], entry["digest"])

        return transform(entries, assign_cell)

    def add_entry(cell: Column, entry: Column) -> Column:
        return _make_cell(
            cell["count"] + entry["count"],
            cell["digest"].bitwiseXOR(entry["digest"]),
            cell["checksum"].bitwiseXOR(F.hash(entry["digest"])),
        )

    def aggregate_cells(sorted_entries: Column) -> Column:
        def aggregate_range(start: Column, end: Column) -> Column:
            empty_cell = struct(lit(0), lit(0), lit(0)).cast(_CELL_TYPE)
            return aggregate(
                F.slice(sorted_entries, start + 2, end - start - 1),
                empty_cell,
                add_entry,
            )

        def aggregate_between_sentinels(sentinel_idx: Column) -> Column:
            num_cells = _NUM_HASHES * width
            return zip_with(
                F.slice(sentinel_idx, 1, num_cells),
                F.slice(sentinel_idx, 2, num_cells),
                aggregate_range,
            )

        indices = sequence(lit(0), size(sorted_entries) - 1)
        return let(
            F.filter(indices, lambda i: sorted_entries[i]["count"] == 0),
            aggregate_between_sentinels,
        )

    zero = lit(0)
    sentinels = transform(
        sequence(zero, _NUM_HASHES * width),
        lambda cell_idx: with_sort_key(cell_idx, zero, zero.cast("bigint")),
    )
    return let(
        sort_array(concat(sentinels, *map(hash_into_row, range(_NUM_HASHES)))),
        aggregate_cells,
    )


def _make_cell(count: Column, digest: Column, checksum: Column) -> Column:
    return struct(
        count.alias("count"), digest.alias("digest"), checksum.alias("checksum")
    )


def _subtract(cells: Column, other_cells: Column) -> Column:
    def subtract_cell(cell: Column, other: Column) -> Column:
        xor_sums = (
            cell[name].bitwiseXOR(other[name]) for name in ("digest", "checksum")
        )
        return _make_cell(cell["count"] - other["count"], *xor_sums)

    return zip_with(cells, other_cells, subtract_cell)


def _decode_difference(tables: Column) -> Column:
    """Subtract the second table from the first and peel the result; null if not fully decoded."""
    counts = flatten(tables)["count"]
    num_paragraphs = (
        aggregate(counts, lit(0.0), lambda acc, count: acc + count) / _NUM_HASHES
    )

    def build_result(state: Column) -> Column:
        decoded = state["found"]
        digests_by_side = (
            F.filter(decoded, predicate)["digest"]
            for predicate in map(_has_count, (1, -1))
        )
        jaccard = try_divide(
            num_paragraphs - size(decoded), num_paragraphs + size(decoded)
        )
        fields = (
            *map(sort_array, digests_by_side),
            coalesce(jaccard, lit(1.0)),
            size(tables[0]),
        )
        is_empty = forall(
            state["rest"], lambda c: (c["count"] == 0) & (c["digest"] == 0)
        )
        return when(is_empty, struct(*fields).cast(_DIFFERENCE_TYPE))

    initial_state = _make_peel_state(
        _subtract(tables[0], tables[1]), array().cast(_ENTRIES_TYPE), is_stuck=False
    )
    passes = sequence(lit(1), lit(_PEELING_PASSES))
    return aggregate(
        passes, initial_state, lambda state, _: _peel_once(state), build_result
    )


def _peel_once(state: Column) -> Column:
    """Run one peeling pass, removing the digests of all pure cells at once."""
    residual, decoded = state["rest"], state["found"]

    def find_pure_entries(count: int) -> Column:
        cells = F.filter(
            residual,
            lambda c: (c["count"] == count) & (c["checksum"] == F.hash(c["digest"])),
        )
        return _make_entries(array_distinct(cells["digest"]), count)

    def remove_entries(entries: Column) -> Column:
        remaining = _subtract(residual, _build_iblt(entries, _width(residual)))
        next_state = _make_peel_state(
            remaining, concat(decoded, entries), is_stuck=False
        )
        return when(size(entries) > 0, next_state).otherwise(
            _make_peel_state(residual, decoded, is_stuck=True)
        )

    return when(state["is_stuck"], state).otherwise(
        let(concat(find_pure_entries(1), find_pure_entries(-1)), remove_entries)
    )


def _make_peel_state(residual: Column, decoded: Column, is_stuck: bool) -> Column:
    return struct(
        residual.alias("rest"), decoded.alias("found"), lit(is_stuck).alias("is_stuck")
    )


def _has_count(count: int) -> Callable[[Column], Column]:
    return lambda entry: entry["count"] == count
