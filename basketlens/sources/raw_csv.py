"""Raw CSV snapshot deliveries stored one physical line per row.

Each delivered file appears as rows ``(file_name, line_no, line)``.  Parsing
stays inside Spark's JVM expressions:

* a trailing carriage return is removed;
* fields are split with a CSV-aware regular expression (quoted fields may
  hold commas, a doubled quote inside quotes is one quote);
* ``""``, ``NA`` and ``NaN`` fields are null;
* data lines bind to their file's header by name, so column order is free and
  extra columns are ignored.  The header table has one row per file and is
  joined by file name.

Unreadable lines are not dropped silently: ``parse_extract_files`` returns
them with a reason (blank line, field count, a number that is not a number,
or a file that lacks required headers).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.functions.labels import SNAPSHOT_HEADERS

# A CSV field after its comma: a quoted run (with doubled quotes inside) or an unquoted run.
# The possessive quantifiers keep no state per character, so a field may have any length.
CSV_FIELD_PATTERN = r',("(?:[^"]++|"")*+"|[^,]*+)'

# Numbers as text: digits with an optional sign, fraction and exponent, but no type suffix or word.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Field text read as missing.
NULL_TOKENS = ["", "NA", "NaN"]

WHOLE_NUMBER_HEADERS = ["Customer ID", "Age", "Purchase Amount (USD)", "Previous Purchases"]
DECIMAL_HEADERS = ["Review Rating"]
TYPES = {"customer_id": "bigint", "age": "int", "purchase_amount": "bigint",
         "previous_purchases": "int", "review_rating": "double"}


def strip_cr(col: Column) -> Column:
    return F.regexp_replace(col, "\r$", "")


def split_csv(line: Column) -> Column:
    """Array of unquoted field texts of one CSV line."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD_PATTERN), 1)

    def unquote(f: Column) -> Column:
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) > 1)
        inner = F.substring(f, F.lit(2), F.length(f) - 2)
        return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(f)

    return F.transform(raw, unquote)


def file_headers(files: DataFrame) -> DataFrame:
    """One row per file: its header names as written (line 1)."""
    return (files.where(F.col("line_no") == 1)
            .select("file_name", split_csv(strip_cr(F.col("line"))).alias("header")))


def header_audit(files: DataFrame) -> DataFrame:
    """Per file and name: 'ok', 'missing' or 'extra', and whether the file is accepted."""
    expected = F.array(*[F.lit(h) for h, _ in SNAPSHOT_HEADERS])
    headers = file_headers(files).withColumn("_expected", expected)
    accepted = F.size(F.array_except(F.col("_expected"), F.col("header"))) == 0
    names = headers.select("file_name", "header", "_expected", accepted.alias("file_accepted"),
                           F.explode(F.array_union(F.col("header"), F.col("_expected")))
                           .alias("column_name"))
    in_header = F.array_contains(F.col("header"), F.col("column_name"))
    in_expected = F.array_contains(F.col("_expected"), F.col("column_name"))
    status = (F.when(in_header & in_expected, F.lit("ok"))
              .when(in_expected, F.lit("missing")).otherwise(F.lit("extra")))
    return names.select("file_name", "column_name", status.alias("status"), "file_accepted")


def column_name(header: Column) -> Column:
    """The name of any header: 'Purchase Amount (USD)' becomes purchase_amount.

    Case, a '(usd)' suffix, punctuation and the kind of white space don't matter.
    """
    space = r"[\s\p{Z}]"
    name = F.regexp_replace(F.lower(F.regexp_replace(header, f"^{space}+|{space}+$", "")), rf"{space}*\(usd\)", "")
    return F.regexp_replace(F.regexp_replace(name, rf"[^\p{{L}}\p{{N}}_\s\p{{Z}}]", ""), f"{space}+", "_")


@dataclass
class OpenDelivery:
    cells: DataFrame
    quarantine: DataFrame
    rejected: DataFrame


def parse_open_files(files: DataFrame) -> OpenDelivery:
    """Fields of files with any columns, as rows (file_name, line_no, column_name, value).

    A file is rejected whole where two headers share a name, a name is empty or
    line 1 is absent; ``rejected`` tells the headers at fault.  Blank lines and
    lines with too few or too many fields are quarantined.
    """
    headers = file_headers(files).select("file_name", "header", F.transform("header", column_name).alias("names"))
    at_fault = F.filter("header", lambda h: (column_name(h) == "") | (F.size(F.filter("names", lambda n: n == column_name(h))) > 1))
    headers = headers.withColumn("at_fault", at_fault)
    known = files.select("file_name").distinct().join(headers, "file_name", "left")
    rejected = known.where(F.col("names").isNull() | (F.size("at_fault") > 0)).select(
        "file_name", F.when(F.col("names").isNull(), "no_header").otherwise("unclear_names").alias("reason"), F.col("at_fault").alias("headers"))
    accepted = headers.where(F.size("at_fault") == 0).select("file_name", "names")
    lines = files.where(F.col("line_no") > 1).select("file_name", "line_no", strip_cr(F.col("line")).alias("line")) \
        .join(accepted, "file_name").withColumn("fields", split_csv(F.col("line")))
    reason = F.when(F.trim("line") == "", "blank_line").when(F.size("fields") != F.size("names"), "field_count")
    lines = lines.withColumn("reason", reason)
    value = F.when(~F.col("c.fields").isin(NULL_TOKENS), F.col("c.fields"))
    cells = lines.where(F.col("reason").isNull()).select("file_name", "line_no", F.explode(F.arrays_zip("names", "fields")).alias("c")) \
        .select("file_name", "line_no", F.col("c.names").alias("column_name"), value.alias("value"))
    return OpenDelivery(cells, lines.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "line"), rejected)


@dataclass
class ParsedExtract:
    rows: DataFrame
    quarantine: DataFrame
    extra_columns: DataFrame


def parse_extract_files(files: DataFrame) -> ParsedExtract:
    expected = F.array(*[F.lit(h) for h, _ in SNAPSHOT_HEADERS])
    headers = file_headers(files).withColumn(
        "_accepted", F.size(F.array_except(expected, F.col("header"))) == 0)
    data = (files.where(F.col("line_no") > 1)
            .withColumn("_text", strip_cr(F.col("line"))))
    data = data.join(headers, "file_name", "left")
    fields = split_csv(F.col("_text"))
    data = data.withColumn("_fields", fields)

    def field(header: str) -> Column:
        pos = F.array_position(F.col("header"), F.lit(header))
        value = F.when(pos > 0, F.try_element_at(F.col("_fields"), pos.cast("int")))
        return F.when(value.isin(NULL_TOKENS), F.lit(None).cast("string")).otherwise(value)

    data = data.select("file_name", "line_no", "_text", "_accepted", "header", "_fields",
                       *[field(h).alias(name) for h, name in SNAPSHOT_HEADERS])
    reasons = [
        (F.col("header").isNull(), "no_header"),
        (~F.col("_accepted"), "file_missing_headers"),
        (F.trim(F.col("_text")) == "", "blank_line"),
        (F.size(F.col("_fields")) != F.size(F.col("header")), "field_count"),
    ]
    for h, name in SNAPSHOT_HEADERS:
        if h in WHOLE_NUMBER_HEADERS:
            bad = F.col(name).isNotNull() & (~F.col(name).rlike(r"^[+-]?[0-9]+$")
                                             | F.col(name).try_cast(TYPES[name]).isNull())
            reasons.append((bad, f"not_whole_number:{name}"))
        elif h in DECIMAL_HEADERS:
            bad = F.col(name).isNotNull() & ~F.col(name).rlike(NUMBER_PATTERN)
            reasons.append((bad, f"not_a_number:{name}"))
    reason = None
    for cond, text in reasons:
        reason = (F.when(cond, F.lit(text)) if reason is None
                  else reason.when(cond, F.lit(text)))
    data = data.withColumn("reason", reason)
    typed = [F.col(name).try_cast(TYPES[name]).alias(name) if name in TYPES else F.col(name)
             for _, name in SNAPSHOT_HEADERS]
    rows = data.where(F.col("reason").isNull()).select(*typed, "file_name", "line_no")
    quarantine = data.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "reason", F.col("_text").alias("line"))
    extras = headers.select("file_name", F.array_except(F.col("header"), expected)
                            .alias("extra_columns"))
    return ParsedExtract(rows, quarantine, extras)
