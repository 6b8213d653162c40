"""Typed load of delivered purchase text files.

Files arrive as lines (file_name, line_number, line); line 1 of each file is
the header.  Two dialects turn a line into eight fields:

* ``text`` (default): split at every comma; quotes are ordinary characters;
  a field that is exactly ``\\N`` is NULL and any other backslash rejects
  the line, since escapes cannot be decoded safely.
* ``csv``: a field that starts and ends with a double quote is quoted
  (commas inside do not split, ``""`` is one quote); an unquoted empty field
  and an unquoted ``\\N`` are NULL, a quoted empty field is ``''``; lines with
  unbalanced quotes are rejected.

The fields are then typed by the purchase table's rules: VARCHAR lengths
(an excess made only of trailing spaces is cut off), 32-bit integers with
surrounding blanks allowed, three timestamp layouts, and prices rounded half
away from zero to three places that must stay below 100000.  Every check is a
built-in expression evaluated in one projection: each line gets either typed
values or the first rule it breaks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custpulse.schemas import PURCHASE_COLUMNS, PURCHASE_VARCHAR_LENGTHS

NULL_MARKER = "\\N"

# Quoted CSV field: "...", with "" standing for one quote.  Possessive
# quantifiers keep the regex engine from backtracking through long fields.
_QUOTED = '"(?:[^"]++|"")*+"'
# Quotes inside an unquoted field are ordinary characters, but must come in pairs.
_UNQUOTED = '(?:[^,"]++|"[^",]*+")*+'
_CSV_FIELD = f"(?:{_QUOTED}(?=,|\\z)|{_UNQUOTED})"
_CSV_LINE = f"\\A{_CSV_FIELD}(?:,{_CSV_FIELD})*+\\z"

_INT = "^\\s*[+-]?[0-9]+\\s*$"
_PRICE = "^\\s*[+-]?(?:[0-9]+\\.?[0-9]*|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?\\s*$"
_DATE_TIME = "^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"
_DATE_ONLY = "^([0-9]{4})-([0-9]{2})-([0-9]{2})$"
_US_DATE_TIME = "^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})$"

PRICE_LIMIT = 100000


def _part(text: Column, pos: int, length: int) -> Column:
    return F.substring(text, pos, length).cast("int")


def parse_timestamp(text: Column) -> Column:
    """yyyy-MM-dd HH:mm:ss, yyyy-MM-dd (midnight) or M/d/yyyy H:mm; NULL otherwise.

    The layout is recognised by a regex; its fields are then taken by
    position (fixed-width layouts) or by one split (the M/d/yyyy layout) and
    assembled with ``try_make_timestamp_ntz``, so impossible dates yield NULL
    instead of an error and no time zone is involved.
    """
    zero = F.lit(0)
    full = F.try_make_timestamp_ntz(_part(text, 1, 4), _part(text, 6, 2), _part(text, 9, 2),
                                    _part(text, 12, 2), _part(text, 15, 2), _part(text, 18, 2))
    day = F.try_make_timestamp_ntz(_part(text, 1, 4), _part(text, 6, 2), _part(text, 9, 2),
                                   zero, zero, zero)
    us = F.split(text, "[/ :]", -1)

    def u(i):
        return F.get(us, i).cast("int")

    us_ts = F.try_make_timestamp_ntz(u(2), u(0), u(1), u(3), u(4), zero)
    # make_timestamp would roll a second of 60 into the next minute; the
    # layout allows 00-59 only.
    return (F.when(text.rlike(_DATE_TIME) & (_part(text, 18, 2) < 60), full)
            .when(text.rlike(_DATE_TIME), F.lit(None))
            .when(text.rlike(_DATE_ONLY), day)
            .when(text.rlike(_US_DATE_TIME), us_ts))


def parse_int32(text: Column) -> Column:
    """A 32-bit integer with optional sign and surrounding blanks; NULL otherwise."""
    return F.when(text.rlike(_INT), F.trim(text).try_cast("int"))


def parse_price(text: Column) -> Column:
    """Rounded half away from zero to 3 places; NULL when not a number or |x| >= 100000."""
    # A cast rounds to its type's decimals, so digits beyond them are cut off first:
    # rounding twice could carry a price over the half.
    digits = F.regexp_replace(F.trim(text), "^([^.eE]*\\.[0-9]{32})[0-9]+$", "$1")
    rounded = F.round(F.when(text.rlike(_PRICE), digits.try_cast("decimal(38,32)")), 3)
    return F.when(F.abs(rounded) < PRICE_LIMIT, rounded.cast("decimal(8,3)"))


def fit_varchar(text: Column, length: int) -> Column:
    """The value if it fits; cut to length when the excess is only trailing spaces."""
    return (F.when(F.char_length(text) <= length, text)
            .when(F.char_length(F.rtrim(text)) <= length, F.substring(text, 1, length)))


def _split_text(line: Column) -> tuple[Column, Column]:
    """Fields of the text dialect and the structural rejection reason."""
    fields = F.split(line, ",", -1)
    has_bad_backslash = F.exists(fields, lambda f: f.contains("\\") & (f != F.lit(NULL_MARKER)))
    reason = (F.when(F.size(fields) != 8, F.lit("field_count"))
              .when(has_bad_backslash, F.lit("backslash_escape")))
    values = F.transform(fields, lambda f: F.when(f != F.lit(NULL_MARKER), f))
    return values, reason


def _split_csv(line: Column) -> tuple[Column, Column]:
    """Fields of the CSV dialect and the structural rejection reason."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({_CSV_FIELD})"), 1)

    def value(f):
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        inner = F.regexp_replace(F.substring(f, 2, F.length(f) - 2), '""', '"')
        return (F.when(quoted, inner)
                .when((f == "") | (f == F.lit(NULL_MARKER)), F.lit(None).cast("string"))
                .otherwise(f))

    reason = (F.when(~line.rlike(_CSV_LINE), F.lit("unbalanced_quotes"))
              .when(F.size(raw) != 8, F.lit("field_count")))
    return F.transform(raw, value), reason


def type_fields(df: DataFrame, values: Column, structural_reason: Column) -> DataFrame:
    """Typed purchase columns plus ``reason``: NULL when the line is accepted."""
    f = {name: F.get(F.col("_v"), i) for i, name in enumerate(PURCHASE_COLUMNS)}
    typed = {
        "invoice_number": fit_varchar(f["invoice_number"], PURCHASE_VARCHAR_LENGTHS["invoice_number"]),
        "stock_code": fit_varchar(f["stock_code"], PURCHASE_VARCHAR_LENGTHS["stock_code"]),
        "detail": fit_varchar(f["detail"], PURCHASE_VARCHAR_LENGTHS["detail"]),
        "quantity": parse_int32(f["quantity"]),
        "invoice_date": parse_timestamp(f["invoice_date"]),
        "unit_price": parse_price(f["unit_price"]),
        "customer_id": parse_int32(f["customer_id"]),
        "country": fit_varchar(f["country"], PURCHASE_VARCHAR_LENGTHS["country"]),
    }
    # A non-NULL field whose typed value is NULL broke that column's rule.
    checks = [("too_long_" + c if c in PURCHASE_VARCHAR_LENGTHS else "bad_" + c,
               f[c].isNotNull() & F.col("_t_" + c).isNull()) for c in PURCHASE_COLUMNS]
    reason = F.col("_structural")
    for label, broken in checks:
        reason = F.when(reason.isNotNull(), reason).when(broken, F.lit(label))
    staged = df.withColumn("_v", values).withColumn("_structural", structural_reason)
    staged = staged.select("*", *[typed[c].alias("_t_" + c) for c in PURCHASE_COLUMNS])
    return staged.select("*", reason.alias("reason"))


def parse_purchase_lines(lines: DataFrame, dialect: str = "text") -> DataFrame:
    """Parse every non-header line: typed columns, the line and a reason (NULL = accepted)."""
    if dialect not in ("text", "csv"):
        raise ValueError("dialect must be 'text' or 'csv'")
    body = lines.where(F.col("line_number") != 1)
    values, reason = (_split_text if dialect == "text" else _split_csv)(F.col("line"))
    typed = type_fields(body, values, reason)
    return typed.select("file_name", "line_number", "line", "reason",
                        *[F.col("_t_" + c).alias(c) for c in PURCHASE_COLUMNS])


def accepted_rows(parsed: DataFrame) -> DataFrame:
    return (parsed.where(F.col("reason").isNull())
            .select("file_name", "line_number", *PURCHASE_COLUMNS))


def rejected_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_number", "line", "reason")


def _file_lines(files: DataFrame) -> DataFrame:
    """(file_name, line_number, line) from (file_name, content) rows.

    Lines end at LF (a CR before it is part of the terminator); a final
    terminator does not start an extra empty line.
    """
    body = F.regexp_replace(F.col("content"), "\\r?\\n$", "")
    return (files.select("file_name", F.posexplode(F.split(body, "\\r?\\n", -1)).alias("_i", "line"))
            .select("file_name", (F.col("_i") + 1).cast("bigint").alias("line_number"), "line"))


def _whole_files(reader, path: str) -> DataFrame:
    df = reader.format("text").option("wholetext", "true").option("recursiveFileLookup", "true").load(path)
    return df.select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("content"))


def read_purchase_files(spark, path: str) -> DataFrame:
    """Delivered purchase text files on storage as (file_name, line_number, line).

    Each file is read whole so its lines can be numbered (line 1 is the
    header); files are distributed across tasks, one file per task.
    """
    return _file_lines(_whole_files(spark.read, path))


def purchase_file_stream(spark, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Purchase files landing in a folder, as a stream of numbered lines.

    The file source takes each path once and delivers all lines of a file in
    the same micro-batch.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _file_lines(_whole_files(reader, landing_dir))


# DuckDB statements of the text-dialect load: the accepted rows and the
# rejected lines with the first rule each breaks (same labels as above).
def _load_sql(dialect: str = "text") -> str:
    cols = []
    if dialect == "text":
        checks = ["CASE WHEN nf <> 8 THEN 'field_count'", "WHEN nbs > 0 THEN 'backslash_escape'"]
    else:
        checks = ["CASE WHEN NOT ok THEN 'unbalanced_quotes'", "WHEN nf <> 8 THEN 'field_count'"]
    for i, c in enumerate(PURCHASE_COLUMNS, start=1):
        x = f"g[{i}]"
        if c in PURCHASE_VARCHAR_LENGTHS:
            n = PURCHASE_VARCHAR_LENGTHS[c]
            typed = (f"CASE WHEN {x} IS NULL THEN NULL WHEN length({x}) <= {n} THEN {x} "
                     f"WHEN length(rtrim({x}, ' ')) <= {n} THEN left({x}, {n}) END")
            label = f"too_long_{c}"
        elif c in ("quantity", "customer_id"):
            typed = f"CASE WHEN regexp_full_match({x}, '\\s*[+-]?[0-9]+\\s*') THEN TRY_CAST({x} AS INTEGER) END"
            label = f"bad_{c}"
        elif c == "invoice_date":
            typed = (f"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
                     f"THEN try_strptime({x}, '%Y-%m-%d %H:%M:%S') "
                     f"WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({x}, '%Y-%m-%d') "
                     f"WHEN regexp_full_match({x}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{2}}') "
                     f"THEN try_strptime({x}, '%m/%d/%Y %H:%M') END")
            label = f"bad_{c}"
        else:
            num = f"round(TRY_CAST(trim({x}) AS DECIMAL(38,32)), 3)"
            typed = (f"CASE WHEN regexp_full_match({x}, "
                     f"'\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*') "
                     f"AND abs({num}) < 100000 THEN CAST({num} AS DECIMAL(8,3)) END")
            label = f"bad_{c}"
        cols.append(f"{typed} AS {c}")
        checks.append(f"WHEN {x} IS NOT NULL AND ({typed}) IS NULL THEN '{label}'")
    reason = " ".join(checks) + " END"
    if dialect == "text":
        split = """
WITH l AS (SELECT file_name, line_number, line, string_split(line, ',') AS f
           FROM purchase_file_lines WHERE line_number <> 1),
v AS (SELECT file_name, line_number, line, len(f) AS nf,
             len(list_filter(f, lambda x: contains(x, chr(92)) AND x <> chr(92) || 'N')) AS nbs,
             list_transform(f, lambda x: CASE WHEN x = chr(92) || 'N' THEN NULL ELSE x END) AS g
      FROM l),"""
    else:
        plain = '(?:[^,"]|"[^",]*")*'
        field = f'(?:"(?:[^"]|"")*"|{plain})'
        found = f'(?:"(?:[^"]|"")*"{plain}|{plain})'
        split = f"""
WITH l AS (SELECT file_name, line_number, line,
                  regexp_full_match(line, '{field}(?:,{field})*') AS ok,
                  regexp_extract_all(',' || line, ',({found})', 1) AS f
           FROM purchase_file_lines WHERE line_number <> 1),
v AS (SELECT file_name, line_number, line, ok, len(f) AS nf,
             list_transform(f, lambda x: CASE
                 WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                     THEN replace(substr(x, 2, length(x) - 2), '""', '"')
                 WHEN x = '' OR x = chr(92) || 'N' THEN NULL ELSE x END) AS g
      FROM l),"""
    return split + f"""
t AS (SELECT file_name, line_number, line, {reason} AS reason, {", ".join(cols)} FROM v)
"""


LOAD_USER_PURCHASE_SQL = _load_sql() + (
    "SELECT file_name, line_number, " + ", ".join(PURCHASE_COLUMNS) + " FROM t WHERE reason IS NULL\n")

LOAD_USER_PURCHASE_REJECTS_SQL = _load_sql() + (
    "SELECT file_name, line_number, line, reason FROM t WHERE reason IS NOT NULL\n")

LOAD_USER_PURCHASE_CSV_DIALECT_SQL = _load_sql("csv") + (
    "SELECT file_name, line_number, " + ", ".join(PURCHASE_COLUMNS) + " FROM t WHERE reason IS NULL\n")
