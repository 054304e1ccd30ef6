"""Daily correction files delivered as raw text lines.

Each file starts with a header naming the 21 report columns in that file's
order (a leading byte-order mark is not part of the first name). Every later
line is parsed on its own as CSV: commas separate fields, double quotes
enclose a field and a doubled quote inside stands for one. Lines with an
unclosed quote or a field count other than 21 are malformed; empty lines are
skipped. Parsing runs in the JVM with regular expressions, and each line
meets its file's header through an equi-join on the file name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoincidents.sources.incidents import RAW_COLUMNS, typed_columns

# One CSV field after a comma (the line gets a leading comma): quoted, with doubled quotes inside, or plain.
# Possessive repeats keep no way back, so a field may be of any length.
FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
EXPECTED_FIELDS = len(RAW_COLUMNS)


def _quote_count(line: Column) -> Column:
    return F.length(line) - F.length(F.regexp_replace(line, '"', ""))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Tag each line: ``kind`` is header, blank, record or malformed, with ``reason``.

    Adds ``fields`` (array of field texts, nulls for empty plain fields) and
    ``field_count`` for lines that are not headers or blank.
    """
    line = F.col("line")
    raw_fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)
    fields = F.transform(
        raw_fields,
        lambda f: F.when(f.startswith('"'),
                         F.regexp_replace(F.substring(f, F.lit(2), F.length(f) - 2), '""', '"'))
        .when(f == "", F.lit(None).cast("string")).otherwise(f))
    unclosed = _quote_count(line) % 2 == 1
    tagged = lines.withColumns({
        "kind": F.when(F.col("line_no") == 1, F.lit("header"))
                 .when(line == "", F.lit("blank"))
                 .when(unclosed, F.lit("malformed"))
                 .when(F.size(raw_fields) != EXPECTED_FIELDS, F.lit("malformed"))
                 .otherwise(F.lit("record")),
        "reason": F.when((F.col("line_no") != 1) & (line != "") & unclosed, F.lit("unclosed_quote"))
                   .when((F.col("line_no") != 1) & (line != "")
                         & (F.size(raw_fields) != EXPECTED_FIELDS), F.lit("field_count")),
        "field_count": F.when(~unclosed, F.size(raw_fields)),
        "fields": fields,
    })
    return tagged


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: ``file_name`` and its column names in order."""
    header = F.regexp_replace(F.col("line"), "^\ufeff", "")
    return (lines.where(F.col("line_no") == 1)
            .select("file_name", F.transform(F.split(header, ","),
                                             lambda n: F.lower(F.trim(n))).alias("names")))


def parse_feed(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records with the 21 raw text columns plus file_name, line_no; malformed lines).

    Malformed lines carry ``file_name, line_no, reason, fields`` (the field
    count, null for an unclosed quote).
    """
    tagged = classify_lines(lines.select("file_name", "line_no", "line"))
    malformed = tagged.where(F.col("kind") == "malformed").select(
        "file_name", "line_no", "reason",
        F.when(F.col("reason") == "field_count", F.col("field_count")).alias("fields"))
    records = tagged.where(F.col("kind") == "record").select("file_name", "line_no", "fields")
    headed = records.join(file_headers(lines), "file_name")
    by_name = F.map_from_arrays("names", "fields")
    raw = headed.select(*[by_name[c].alias(c) for c in RAW_COLUMNS], "file_name", "line_no")
    return raw, malformed


def typed_feed_records(raw_records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Feed records renamed and typed like prepared rows, with file_name and line_no."""
    extra = [F.col(c) for c in (keep or [])]
    return raw_records.select(*typed_columns(), "file_name", "line_no", *extra)
