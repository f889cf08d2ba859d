"""Validate and parse delivered CSV files, represented as a table of numbered lines.

All work is done per line or aggregated per file, so a very large file is distributed across many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    isnull,
    lit,
    min_by,
    posexplode,
    size,
    struct,
    when,
)

from tarmac.functions.csv_text import (
    TYPE_NAMES,
    count_fields,
    field_value,
    is_blank,
    narrowest_type,
    split_fields,
    split_balanced_fields,
)
from tarmac.operators.fingerprint import group_fingerprints
from tarmac.operators.lookup import Lookup
from tarmac.plans.cleaning import (
    clean_flights,
    cast_flight_fields,
    with_rejection_reasons,
)
from tarmac.schemas import CSV_COLUMNS, CSV_HEADER, RECORD_FIELDS
from tarmac.workspace import materialise

LOADED = "loaded"
RESENT = "resent"
REJECTED = "rejected"
MALFORMED = "malformed"

_FINGERPRINT_COLUMNS = ["row_count", "digest"]
_LINE_KINDS = ("blank", "header", "good", "malformed")
_HEADER_START = f"{next(iter(CSV_COLUMNS))},"


def parse_line_fields(lines: DataFrame) -> DataFrame:
    """Parse each line into string record fields and a `malformed` flag. Supports streaming.

    Empty and missing fields become null, and extra fields are dropped.
    """
    # Exploding a single-element array prevents Spark from inlining the split into every downstream filter.
    parsed = lines.select(
        "line_id",
        "file_name",
        explode(array(split_fields(col("line")))).alias("fields"),
    )
    return parsed.select(
        "line_id",
        "file_name",
        *[
            field_value(col("fields"), position).alias(name)
            for position, name in enumerate(RECORD_FIELDS)
        ],
        (size("fields") != len(RECORD_FIELDS)).alias("malformed"),
    )


def parse_typed_records(lines: DataFrame) -> DataFrame:
    """Parse every non-blank, non-header line into a typed record, including malformed lines."""
    line = col("line")
    data = lines.filter(~is_blank(line) & ~line.startswith(_HEADER_START))
    return cast_flight_fields(parse_line_fields(data)).drop("flight_date")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add each line's `kind`: blank, header, good or malformed. Field values are not validated."""
    line = col("line")
    kind = (
        when(is_blank(line), "blank")
        .when(line == CSV_HEADER, "header")
        .when(count_fields(line) == len(RECORD_FIELDS), "good")
        .otherwise("malformed")
    )
    return lines.withColumn("kind", kind)


def file_audit(classified_lines: DataFrame) -> DataFrame:
    """Check that each file starts with the expected header, and count its lines by kind."""
    return classified_lines.groupBy("file_name").agg(
        bool_or((col("line_no") == 1) & (col("kind") == "header")).alias("header_ok"),
        count("*").alias("total_lines"),
        *[count_if(col("kind") == kind).alias(f"{kind}_lines") for kind in _LINE_KINDS],
    )


def infer_schemas(lines: DataFrame) -> DataFrame:
    """For each column in a file's header, count the non-empty values and infer the narrowest type that fits them.

    A column is inferred as string if it contains even one 'NA' or has no values at all.
    """
    line = col("line")
    first_lines = lines.filter(col("line_no") == 1)
    headers = materialise(
        first_lines.groupBy("file_name").agg(min_by(line, "line_id").alias("header"))
    )
    data = (
        Lookup.measured(headers)
        .attach(lines, ["file_name"])
        .filter(~is_blank(line) & (line != col("header")))
    )
    column_stats = (
        data.select(
            "file_name", posexplode(split_fields(line)).alias("position", "value")
        )
        .filter(col("value") != "")
        .groupBy("file_name", "position")
        .agg(
            count("*").alias("filled_values"),
            F.max(narrowest_type(col("value"))).alias("widest"),
        )
    )
    columns = headers.select(
        "file_name",
        posexplode(split_fields(col("header"))).alias("position", "column_name"),
    )
    return columns.join(column_stats, ["file_name", "position"], "left").select(
        "file_name",
        (col("position") + 1).alias("column_no"),
        "column_name",
        coalesce("filled_values", lit(0)).alias("filled_values"),
        coalesce(get(lit(list(TYPE_NAMES)), "widest"), lit("string")).alias(
            "inferred_type"
        ),
    )


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Map each file to the first file by name that has the same lines in any order, which may be itself.

    Files are compared by digest, so neither lines nor file pairs are shuffled.
    """
    fingerprints = group_fingerprints(lines, ["file_name"], "line")
    originals = fingerprints.groupBy("row_count", "digest").agg(
        F.min("file_name").alias("same_as")
    )
    return fingerprints.join(originals, ["row_count", "digest"], "left").select(
        "file_name",
        col("row_count").alias("line_count"),
        "same_as",
        (col("same_as") != col("file_name")).alias("is_resent"),
    )


def file_statuses(lines: DataFrame, ledger: DataFrame | None) -> DataFrame:
    """Return the `status`, `row_count` and `digest` of each file not yet in the ledger of processed files.

    Among new files with identical lines, the first by name is loaded, unless the ledger shows that content as loaded.
    """
    if ledger is not None:
        lines = Lookup.measured(ledger.select("file_name")).attach(
            lines, ["file_name"], "left_anti"
        )
    valid_headers = lines.filter((col("line_no") == 1) & (col("line") == CSV_HEADER))
    valid_headers = valid_headers.select(
        "file_name", lit(True).alias("headed")
    ).distinct()
    new_files = materialise(
        group_fingerprints(lines, ["file_name"], "line").join(
            valid_headers, "file_name", "left"
        )
    )
    candidates = new_files.filter("headed").select(
        *_FINGERPRINT_COLUMNS, struct(lit(1).alias("turn"), "file_name").alias("claim")
    )
    if ledger is not None:
        loaded = ledger.filter(col("status") == LOADED)
        candidates = candidates.union(
            loaded.select(
                *_FINGERPRINT_COLUMNS, struct(lit(0).alias("turn"), "file_name")
            )
        )
    originals = candidates.groupBy(*_FINGERPRINT_COLUMNS).agg(
        F.min("claim")["file_name"].alias("first")
    )
    status = (
        when(isnull("headed"), REJECTED)
        .when(col("first") == col("file_name"), LOADED)
        .otherwise(RESENT)
    )
    return new_files.join(originals, _FINGERPRINT_COLUMNS, "left").select(
        "file_name", status.alias("status"), *_FINGERPRINT_COLUMNS
    )


def validate_records(lines: DataFrame, carriers: DataFrame) -> DataFrame:
    """Return each non-blank, non-header line with its record fields as strings and a rejection `reason`.

    The reason is 'malformed', the fields that fail the cleaning checks, or empty for a valid record.
    """
    data = classify_lines(lines).filter(col("kind").isin("good", MALFORMED))
    fields = when(col("kind") == "good", split_balanced_fields(col("line")))
    parsed = data.select(
        "file_name", "line_no", "line", explode(array(fields)).alias("fields")
    )
    field_exprs = {
        name: field_value(col("fields"), position)
        for position, name in enumerate(RECORD_FIELDS)
    }
    records = with_rejection_reasons(parsed.withColumns(field_exprs), carriers)
    reason = when(isnull("fields"), MALFORMED).otherwise(col("reasons"))
    return records.select(
        "file_name", "line_no", "line", *RECORD_FIELDS, reason.alias("reason")
    )


def accepted_flights(records: DataFrame, carriers: DataFrame) -> DataFrame:
    """Return the valid records from `validate_records`, typed, with their date, carrier name, file and line number."""
    return clean_flights(
        records.filter(col("reason") == "").drop("line", "reason"), carriers
    )
