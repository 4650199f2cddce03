"""Read and write CSV files with a header row, preserving field values."""

from __future__ import annotations

import logging
import re
from collections.abc import Collection, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tundish.functions.parsing import parse_boolean_strict
from tundish.operators.grouping import union_all
from tundish.sources.files import FileSystemClient

log = logging.getLogger(__name__)


def read_csv(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str] | None = None,
    separator: str = ",",
    optional: Collection[str] = (),
) -> DataFrame:
    """Read a CSV file or directory by header. Empty fields become null; malformed records fail.

    ``column_types`` maps column names to types. Every file must contain these columns, in any order,
    unless they are ``optional``. Extra columns are kept as strings and are null for files that lack
    them. Without ``column_types``, the schema is inferred, which requires an extra scan.
    """
    dfs = []
    for paths, is_multiline in _group_files_by_layout(spark, path) or [(path, False)]:
        rows = spark.read.csv(
            paths,
            header=True,
            sep=separator,
            escape='"',
            multiLine=is_multiline,
            inferSchema=column_types is None,
            enforceSchema=False,
            mode="FAILFAST",
        )
        if missing := sorted(
            set(column_types or ()) - set(optional) - set(rows.columns)
        ):
            raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
        typed_columns = {
            name: (
                parse_boolean_strict(name)
                if dtype == "boolean"
                else F.col(name).cast(dtype)
            )
            for name, dtype in (column_types or {}).items()
            if dtype != "string" and name in rows.columns
        }
        dfs.append(rows.withColumns(typed_columns))
    return union_all(dfs)


def _group_files_by_layout(
    spark: SparkSession, path: str
) -> list[tuple[list[str], bool]]:
    """Group files by header and presence of multiline records, as ``(paths, is_multiline)`` pairs.

    Multiline files are not splittable, so Spark reads each in a single task. They are detected by
    looking for lines with an odd number of quotes, a check that can run in parallel.
    """
    line = F.col("value")
    metadata = F.col("_metadata")
    n_quotes = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    first_block_line_hash = F.when(
        (metadata["file_block_start"] == 0) & (F.trim(line) != ""), F.xxhash64(line)
    )
    file_layouts = (
        spark.read.text(path)
        .groupBy(metadata["file_path"].alias("file"))
        .agg(
            F.first(first_block_line_hash, True).alias("header"),
            F.bool_or(n_quotes % 2 == 1).alias("breaks"),
        )
    )
    paths_by_layout: dict[tuple, list[str]] = {}
    for file_uri, *layout in sorted(
        file_layouts.filter(F.isnotnull("header")).collect()
    ):
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(file_uri))
        paths_by_layout.setdefault(tuple(layout), []).append(escaped_path)
    return [
        (paths, is_multiline) for (_, is_multiline), paths in paths_by_layout.items()
    ]


def write_csv(rows: DataFrame, path: str) -> int:
    """Overwrite the directory ``path`` with one CSV file per task and return the row count.

    Booleans are written as True and False; nulls and empty strings are written as empty fields.
    """
    formatted_booleans = {
        name: F.when(rows[name], "True").when(~rows[name], "False")
        for name, dtype in rows.dtypes
        if dtype == "boolean"
    }
    observation = Observation()
    rows.withColumns(formatted_booleans).observe(
        observation, F.count("*").alias("rows")
    ).write.csv(
        path,
        mode="overwrite",
        header=True,
        escape='"',
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    log.info("%s: wrote %d rows", path, observation.get["rows"])
    return observation.get["rows"]


def write_sorted_csv(
    report: DataFrame, order_by: Sequence[Column], output_dir: str, file_name: str
) -> int:
    """Overwrite ``output_dir`` with one sorted CSV named ``file_name`` and return the row count.

    A single task writes the file, so use this for aggregated reports, not row-level data.
    """
    n_rows = write_csv(report.coalesce(1).sortWithinPartitions(*order_by), output_dir)
    fs = FileSystemClient(report.sparkSession, output_dir)
    (part_file,) = fs.glob(f"{output_dir}/part-*")
    fs.move(part_file, f"{output_dir}/{file_name}")
    return n_rows
