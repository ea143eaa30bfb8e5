"""Restore archived lines to a directory so that a file stream can reprocess them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, regexp_extract, replace, url_decode


def restore_lines(lines: DataFrame, output_dir: str) -> None:
    """Append each ``line_text`` to a directory of text files, ignoring its source file."""
    lines.select("line_text").write.mode("append").text(output_dir)


def restore_files(lines: DataFrame, output_dir: str) -> None:
    """Append lines partitioned by ``file_name``. Large files are split into multiple part files."""
    rebalanced_df = lines.select("file_name", "line_text").hint(
        "rebalance", "file_name"
    )
    rebalanced_df.write.mode("append").partitionBy("file_name").text(output_dir)


def original_file_name(path: Column) -> Column:
    """Extract ``file_name`` from the URI of a part file written by :func:`restore_files`."""
    name = regexp_extract(path, "/file_name=([^/]*)/[^/]*$", 1)
    # The name is percent-encoded twice (partition path, then URI); neither uses "+" for a space.
    for _ in range(2):
        name = url_decode(replace(name, lit("+"), lit("%2B")))
    return name
