"""The landing feed: raw CSV lines parsed against the fixed flight schema.

Input is one row per physical line: (file_name, line_no, line).  Each line is
cleaned (one leading byte-order mark and one trailing carriage return
removed), classed as blank, header or data, split on the commas that lie
outside double quotes, and every field is checked against its column's type.
No type is inferred.  All of it is column expressions, so a line never leaves
the JVM and every file is parsed by whichever task holds its lines.

Valid lines become typed flight rows; the rest are quarantined with a reason:

* ``field_count`` -- not 58 fields, or a quote left open;
* ``missing_key`` -- record_id or report_ts empty;
* ``bad_value``   -- a non-empty field that does not parse as its type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac import schema as S

HEADER = ",".join(S.FLIGHT_COLUMN_NAMES)
FIELD_COUNT = len(S.FLIGHT_COLUMNS)

# A field that starts with a double quote runs to its closing quote, which a comma
# or the line's end follows; any other field runs to the next comma.  The repeats
# give nothing back, so time and stack don't grow with the number of quotes.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD = f",({_QUOTED}(?=,|$)|[^,]*+)"
_INTEGER = r"^-?[0-9]+$"
_DECIMAL = r"^(-?[0-9]+(\.[0-9]+)?|NaN)$"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}$"

LINE_KINDS = ("blank", "header", "data")
REASONS = ("field_count", "missing_key", "bad_value")


def clean_line(line: Column) -> Column:
    """Drop one leading U+FEFF and one trailing carriage return."""
    no_bom = F.regexp_replace(line, "\\A\uFEFF", "")
    return F.regexp_replace(no_bom, "\\r\\z", "")


def unquote(field: Column) -> Column:
    """A field wrapped in double quotes loses them, and each doubled quote inside becomes one."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.substring(field, 2, 2**31 - 1), '"$', "")
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def parse_field(raw: Column, kind: str) -> Column:
    """The typed value of one raw field; NULL when empty or when it does not parse."""
    text = F.when(raw != "", raw)
    if kind in ("int", "bigint"):
        return F.when(text.rlike(_INTEGER), text.try_cast(kind))
    if kind == "double":
        return F.when(text.rlike(_DECIMAL), text.try_cast("double"))
    if kind == "date":
        return F.when(text.rlike(_DATE), F.try_to_date(text, "yyyy-MM-dd"))
    if kind == "timestamp":
        return F.when(text.rlike(_INSTANT), F.try_to_timestamp(
            F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSX")))
    if kind == "string":
        return text
    raise ValueError(f"no parser for {kind}")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with its kind, its reason when it is a bad data line, and its typed fields.

    Output columns: file_name, line_no, line, kind ('blank', 'header', 'data'),
    reason (NULL for valid data lines and for blank and header lines), valid,
    then the 58 typed flight columns (NULL unless valid).
    """
    text = clean_line(F.col("line"))
    staged = lines.select(
        "file_name", "line_no", "line",
        F.when(text == "", F.lit("blank")).when(text == HEADER, F.lit("header"))
        .otherwise(F.lit("data")).alias("kind"),
        text.alias("_text"),
    )
    has_quote = F.instr(F.col("_text"), '"') > 0
    fields = F.when(has_quote, F.regexp_extract_all(F.concat(F.lit(","), "_text"), F.lit(_FIELD), F.lit(1))).otherwise(
        F.split(F.col("_text"), ",", -1))
    left_open = has_quote & F.exists("_fields", lambda f: f.startswith('"') & ~f.rlike(f"\\A{_QUOTED}\\z"))
    split = staged.withColumn("_fields", fields).withColumn(
        "_shape_ok", (F.size("_fields") == FIELD_COUNT) & ~left_open)
    raws = {name: unquote(F.try_element_at(F.col("_fields"), F.lit(i + 1)))
            for i, (name, _) in enumerate(S.FLIGHT_COLUMNS)}
    split = split.select("file_name", "line_no", "line", "kind", "_shape_ok",
                         *[raw.alias(f"_raw_{name}") for name, raw in raws.items()])
    typed = {name: parse_field(F.col(f"_raw_{name}"), kind) for name, kind in S.FLIGHT_COLUMNS}
    parsed = split.select("*", *[v.alias(f"_val_{k}") for k, v in typed.items()])
    every_parses = F.lit(True)
    for name, _ in S.FLIGHT_COLUMNS:
        raw, val = F.col(f"_raw_{name}"), F.col(f"_val_{name}")
        every_parses = every_parses & ((raw == "") | val.isNotNull())
    key_missing = (F.col(f"_raw_{S.RECORD_KEY}") == "") | (F.col(f"_raw_{S.DELIVERY_TS}") == "")
    reason = (
        F.when(F.col("kind") != "data", F.lit(None).cast("string"))
        .when(~F.col("_shape_ok"), F.lit("field_count"))
        .when(key_missing, F.lit("missing_key"))
        .when(~every_parses, F.lit("bad_value"))
    )
    out = parsed.withColumn("reason", reason).withColumn(
        "valid", (F.col("kind") == "data") & F.col("reason").isNull())
    row = F.struct(
        "file_name", "line_no", "line", "kind", "reason", "valid",
        *[F.when(F.col("valid"), F.col(f"_val_{name}")).alias(name) for name, _ in S.FLIGHT_COLUMNS],
    )
    # A one-row generator per line keeps later filters on `valid` or `reason`
    # from being pushed below it, where the optimizer would substitute the whole
    # parse into the filter and evaluate the field split once per reference.
    return out.select(F.inline(F.array(row)))


def valid_rows(classified: DataFrame) -> DataFrame:
    """Typed flight rows of the valid lines, with the file and line they came from."""
    return classified.filter(F.col("valid")).select(*S.FLIGHT_COLUMN_NAMES, "file_name", "line_no")


def quarantined(classified: DataFrame) -> DataFrame:
    """Data lines that failed, with the original text and the reason."""
    return classified.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def file_audit(classified: DataFrame) -> DataFrame:
    """Per file: all lines, header, blank, valid and quarantined lines, and distinct valid records."""
    return classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(F.col("kind") == "header").alias("header_lines"),
        F.count_if(F.col("kind") == "blank").alias("blank_lines"),
        F.count_if(F.col("valid")).alias("valid_lines"),
        F.count_if(F.col("reason").isNotNull()).alias("quarantined_lines"),
        F.count_distinct(F.when(F.col("valid"), F.col(S.RECORD_KEY))).alias("distinct_records"),
    )
