"""Parse and validate partner journey uploads with varying delimiters, columns and boolean formats.

The first line of a file is its header. Values may be quoted but never span lines, so a malformed
line does not affect other lines.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tundish.functions.delimited import (
    detect_delimiter,
    has_unclosed_quote,
    split_fields,
)
from tundish.functions.parsing import empty_to_null, is_boolean_string, try_parse_date
from tundish.functions.rates import any_of
from tundish.funnel import FUNNEL
from tundish.journeys import IDENTITY_COLUMNS
from tundish.operators.concurrency import run_concurrently
from tundish.operators.grouping import aggregate_by_id, deduplicate_by_key
from tundish.sources.inputs import INPUT_COLUMNS, JOURNEY_COLUMNS
from tundish.sources.lake import Lake
from tundish.sources.scratch import materialized

LOADED_TABLE = "upload_journeys"
QUARANTINE_TABLE = "upload_quarantine"
ACCEPTED_TABLE = "accepted_journeys"
VALIDATION_RESULTS_TABLE = "upload_verdicts"


def _parse_headers(uploads: DataFrame) -> DataFrame:
    """Add each file's ``lines``, its ``delimiter`` and the column names of its ``header``."""
    without_bom = F.regexp_replace("file_text", r"\A\ufeff", "")
    first_line = F.get("lines", 0)
    return (
        uploads.withColumn("lines", F.split(without_bom, r"\r?\n"))
        .withColumn("delimiter", detect_delimiter(first_line))
        .withColumn("header", split_fields(first_line, "delimiter"))
    )


def _explode_data_lines(files: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per non-empty ``line`` after the header, with its ``fields``."""
    return (
        files.withColumn("width", F.size("header"))
        .select(
            "upload_id",
            "delimiter",
            "width",
            *extra_cols,
            F.posexplode("lines").alias("n", "line"),
        )
        .filter((F.col("n") > 0) & (F.col("line") != ""))
        .withColumns(
            {
                "line_no": F.col("n").cast("long") + 1,
                "fields": split_fields("line", "delimiter"),
            }
        )
        .withColumn(
            "is_malformed",
            has_unclosed_quote("line") | (F.size("fields") != F.col("width")),
        )
    )


def parse_lines(uploads: DataFrame) -> DataFrame:
    """Parse each data line into a ``status`` and typed columns, keeping ``raw_line`` if invalid.

    A line is ``malformed`` if it has an unclosed quote or its field count differs from the header's,
    ``bad_flag`` if a flag is neither empty nor boolean, and otherwise ``ok``. Missing columns,
    empty fields and unparseable dates become null.
    """
    # Resolve column positions once per file. A missing column has position 0, which yields null.
    positions = F.transform(
        F.lit(list(JOURNEY_COLUMNS)),
        lambda name: F.array_position("header", name).cast("int"),
    )
    selected_fields = F.transform(
        "places", lambda pos: empty_to_null(F.get("fields", pos - 1))
    )
    files = _parse_headers(uploads).withColumn("places", positions)
    lines = _explode_data_lines(files, "places").withColumn("texts", selected_fields)
    raw_cols = {name: F.col("texts")[i] for i, name in enumerate(JOURNEY_COLUMNS)}
    status = (
        F.when(F.col("is_malformed"), "malformed")
        .when(
            any_of(~is_boolean_string(raw_cols[name]) for name in FUNNEL.flags),
            "bad_flag",
        )
        .otherwise("ok")
    )
    typed_cols = {
        **{name: raw_cols[name] for name in IDENTITY_COLUMNS},
        **{name: try_parse_date(raw_cols[name]) for name in FUNNEL.dates},
        **{name: raw_cols[name].try_cast("boolean") for name in FUNNEL.flags},
    }
    is_ok = _has_status("ok")
    return lines.withColumn("status", status).select(
        "upload_id",
        "line_no",
        "status",
        *(F.when(is_ok, value).alias(name) for name, value in typed_cols.items()),
        F.when(~is_ok, F.col("line")).alias("raw_line"),
    )


def _has_status(status: str) -> Column:
    return F.col("status") == status


def load_with_quarantine(uploads: DataFrame, lake: Lake) -> None:
    """Write valid lines as journeys, and quarantine invalid lines with their text and status."""
    lines = materialized(parse_lines(uploads))
    valid_lines = lines.filter(_has_status("ok")).drop("raw_line")
    invalid_lines = lines.filter(~_has_status("ok")).select(
        "upload_id", "line_no", "status", "raw_line"
    )
    run_concurrently(
        lake.spark,
        partial(lake.table(LOADED_TABLE).replace, valid_lines),
        partial(lake.table(QUARANTINE_TABLE).replace, invalid_lines),
    )


def validate_files(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Validate each upload using its parsed ``lines``, and return the result as ``verdict``.

    A file is rejected if it is ``empty``, was ``resent`` unchanged by the same partner, has
    ``missing_columns``, or has a ``malformed`` line or a ``bad_flag``, checked in this order. File
    contents are compared by their SHA-256 digests, which are far cheaper to shuffle.
    """
    line_counts = lines.groupBy("upload_id").agg(
        F.count("*").alias("n_lines"),
        F.count_if(_has_status("malformed")).alias("n_malformed"),
        F.count_if(_has_status("bad_flag")).alias("n_bad_flag"),
    )
    original_uploads = (
        uploads.groupBy(F.sha2("file_text", 256), "partner_id")
        .agg(
            F.min_by("upload_id", F.struct("received_at", "upload_id")).alias(
                "upload_id"
            )
        )
        .select("upload_id", F.lit(True).alias("is_original"))
    )
    missing_cols = F.array_except(
        F.lit(list(JOURNEY_COLUMNS)), F.coalesce("header", F.array())
    )
    verdict = (
        F.when(F.col("n_lines") == 0, "empty")
        .when(F.isnull("is_original"), "resent")
        .when(F.col("n_missing_columns") > 0, "missing_columns")
        .when(F.col("n_malformed") > 0, "malformed")
        .when(F.col("n_bad_flag") > 0, "bad_flag")
        .otherwise("accepted")
    )
    count_cols = line_counts.columns[1:]
    return (
        _parse_headers(uploads)
        .select(
            "upload_id",
            "partner_id",
            F.size(missing_cols).cast("long").alias("n_missing_columns"),
        )
        .join(line_counts, "upload_id", "left")
        .join(original_uploads, "upload_id", "left")
        .fillna(0, count_cols)
        .select(
            "upload_id",
            "partner_id",
            *count_cols,
            "n_missing_columns",
            verdict.alias("verdict"),
        )
    )


def load_accepted_files(uploads: DataFrame, lake: Lake) -> None:
    """Write a validation result for every file, and load lines from accepted files only."""
    lines = materialized(parse_lines(uploads).drop("raw_line"))
    validation_results = lake.table(VALIDATION_RESULTS_TABLE).store(
        validate_files(uploads, lines)
    )
    accepted = validation_results.filter(F.col("verdict") == "accepted")
    lake.table(ACCEPTED_TABLE).replace(
        lines.join(accepted, "upload_id", "semi").drop("status")
    )


def infer_column_types(uploads: DataFrame) -> DataFrame:
    """Infer the narrowest type for each column of each file from its well-formed lines.

    ``is_extra`` marks columns that are not in the journey export schema.
    """
    files = _parse_headers(uploads)
    value = F.col("value")
    type_checks = {
        "bigint": value.rlike(r"\A[+-]?[0-9]{1,18}\z"),
        "double": value.rlike(r"\A[+-]?[0-9]++(?:\.[0-9]++)?\z"),
        "boolean": is_boolean_string(value),
        "date": try_parse_date(value).isNotNull(),
    }
    n_values = F.count(value)
    candidates = (
        F.when((n_values > 0) & (F.count_if(check) == n_values), dtype)
        for dtype, check in type_checks.items()
    )
    well_formed_fields = F.when(~F.col("is_malformed"), F.col("fields"))
    inferred_types = (
        _explode_data_lines(files)
        .select("upload_id", F.posexplode(well_formed_fields).alias("n", "field"))
        .withColumn("value", empty_to_null("field"))
        .groupBy("upload_id", "n")
        .agg(
            n_values.alias("n_values"),
            F.coalesce(*candidates, F.lit("string")).alias("kind"),
        )
    )
    column_names = files.select(
        "upload_id", F.posexplode_outer("header").alias("n", "column_name")
    )
    return inferred_types.join(column_names, ["upload_id", "n"]).select(
        "upload_id",
        (F.col("n") + 1).alias("position"),
        "column_name",
        "n_values",
        F.col("kind").alias("inferred_type"),
        (~F.col("column_name").isin(*INPUT_COLUMNS["funnel_events"])).alias("is_extra"),
    )


def reconcile_with_export(uploads: DataFrame, journeys: DataFrame) -> DataFrame:
    """Count the journeys that differ between each partner's uploads and the export.

    Uses the latest valid line per partner and journey. Only non-null uploaded values are
    compared, since files may be missing columns.
    """
    column_groups = {
        "n_other_origin": IDENTITY_COLUMNS[1:],
        "n_other_dates": FUNNEL.dates,
        "n_other_flags": FUNNEL.flags,
    }
    compare_cols = [name for names in column_groups.values() for name in names]
    files = uploads.select(
        "upload_id", F.col("partner_id").alias("sender"), "received_at"
    )
    arrival_order = F.struct("received_at", "upload_id", "line_no")
    latest_records = aggregate_by_id(
        materialized(parse_lines(uploads))
        .filter(F.isnotnull("event_id"))
        .join(files, "upload_id"),
        ["event_id", "sender"],
        F.max_by(F.struct(*compare_cols), arrival_order).alias("sent"),
    )
    exported = deduplicate_by_key(
        journeys, "event_id", *compare_cols, F.lit(True).alias("is_exported")
    )

    def is_mismatch(name: str) -> Column:
        uploaded = F.col(f"sent.{name}")
        return (
            F.col("is_exported")
            & uploaded.isNotNull()
            & ~uploaded.eqNullSafe(F.col(name))
        )

    return (
        latest_records.join(exported, "event_id", "left")
        .groupBy(F.col("sender").alias("partner_id"))
        .agg(
            F.count("*").alias("n_journeys"),
            F.count_if(F.isnull("is_exported")).alias("n_unknown"),
            *(
                F.count_if(any_of(map(is_mismatch, column_groups[name]))).alias(name)
                for name in column_groups
            ),
        )
    )
