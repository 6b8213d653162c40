"""Reading the staged JSON-lines purchase export with an explicit schema.

Each line should hold one JSON object with the purchase fields, in any order.
Values are parsed with ``from_json`` against a fixed schema (never inferred);
malformed lines and fields of the wrong JSON type are set aside with a reason
instead of being silently coerced:

* text fields must be JSON strings (checked on the parsed variant's type);
* ``quantity`` and ``customer_id`` must be JSON integers within 32 bits;
* ``invoice_date`` is text ``yyyy-MM-ddTHH:mm:ss`` with up to six fractional
  digits and no zone;
* ``unit_price`` is a JSON number or a numeric string, rounded half away from
  zero to three places, below 100000 in absolute value.  A number is taken from the
  variant, which keeps up to 38 digits; ``from_json`` would pass it through a double.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custpulse.schemas import PURCHASE_COLUMNS
from custpulse.sources.purchase_text import parse_price

STAGED_PURCHASE_SCHEMA = T.StructType([
    T.StructField("invoice_number", T.StringType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("detail", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("invoice_date", T.StringType()),
    T.StructField("unit_price", T.StringType()),
    T.StructField("customer_id", T.IntegerType()),
    T.StructField("country", T.StringType()),
    T.StructField("_corrupt", T.StringType()),
])

TEXT_FIELDS = ["invoice_number", "stock_code", "detail", "country"]

_ISO_NTZ = "^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2}(?:\\.[0-9]{1,6})?)$"


def parse_iso_timestamp(text):
    """ISO local date-time with up to six fractional digits; NULL when invalid."""
    def part(i):
        return F.regexp_extract(text, _ISO_NTZ, i)

    # make_timestamp would roll a second of 60 into the next minute.
    return F.when(text.rlike(_ISO_NTZ) & (part(6).cast("decimal(8,6)") < 60), F.try_make_timestamp_ntz(
        part(1).cast("int"), part(2).cast("int"), part(3).cast("int"),
        part(4).cast("int"), part(5).cast("int"), part(6).cast("decimal(8,6)")))


def parse_staged_lines(lines: DataFrame) -> DataFrame:
    """Parse (file_name, line_number, line) rows: typed columns and a reason."""
    parsed = lines.select(
        "file_name", "line_number", "line",
        F.from_json("line", STAGED_PURCHASE_SCHEMA,
                    {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"}).alias("j"),
        F.try_parse_json(F.concat(F.lit('{"row":'), "line", F.lit("}"))).alias("_v"),
        F.try_parse_json(F.concat(F.lit("["), "line", F.lit("]"))).isNotNull().alias("_whole"))

    def j(c):
        return F.col("j." + c)

    def json_type(field):
        return F.schema_of_variant(F.variant_get(F.col("_v"), f"$.row.{field}", "variant"))

    # A parser stops after the first value.  No text after the object fits both wrappings.
    row = F.schema_of_variant(F.variant_get(F.col("_v"), "$.row", "variant"))
    is_object = F.coalesce(row.startswith("OBJECT"), F.lit(False)) & F.col("_whole")
    date_text = j("invoice_date")
    ts = parse_iso_timestamp(date_text)
    price = parse_price(F.try_variant_get("_v", "$.row.unit_price", "string"))
    checks = [("malformed_json", ~is_object | j("_corrupt").isNotNull())]
    for c in TEXT_FIELDS:
        checks.append((f"bad_{c}", j(c).isNotNull() & (json_type(c) != "STRING")))
    checks += [("bad_invoice_date", date_text.isNotNull() & ts.isNull()),
               ("bad_unit_price", j("unit_price").isNotNull() & price.isNull())]
    reason = F.lit(None).cast("string")
    for label, broken in reversed(checks):
        reason = F.when(F.coalesce(broken, F.lit(False)), F.lit(label)).otherwise(reason)
    values = {c: j(c) for c in PURCHASE_COLUMNS}
    values["invoice_date"] = ts
    values["unit_price"] = price
    return parsed.select("file_name", "line_number", "line", reason.alias("reason"),
                         *[values[c].alias(c) for c in PURCHASE_COLUMNS])


# DuckDB statement of the accepted staged rows (same rules as above).
def _staged_sql() -> str:
    def jt(f):
        return f"json_type(line, '$.{f}')"

    def js(f):
        return f"json_extract_string(line, '$.{f}')"

    text_ok = " AND ".join(f"({jt(f)} IS NULL OR {jt(f)} IN ('NULL', 'VARCHAR'))" for f in TEXT_FIELDS)
    ints = {f: f"CASE WHEN {jt(f)} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({js(f)} AS INTEGER) END"
            for f in ("quantity", "customer_id")}
    int_ok = " AND ".join(f"({jt(f)} IS NULL OR {jt(f)} = 'NULL' OR {ints[f]} IS NOT NULL)" for f in ints)
    d = js("invoice_date")
    date = (f"CASE WHEN {jt('invoice_date')} = 'VARCHAR' AND regexp_full_match({d}, "
            f"'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}([.][0-9]{{1,6}})?') "
            f"THEN try_strptime(substr({d}, 1, 19), '%Y-%m-%dT%H:%M:%S') + to_microseconds("
            f"CAST(rpad(COALESCE(NULLIF(substr({d}, 21), ''), '0'), 6, '0') AS BIGINT)) END")
    num = f"round(TRY_CAST(trim({js('unit_price')}) AS DECIMAL(38,32)), 3)"
    price = (f"CASE WHEN {jt('unit_price')} IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR') "
             f"AND regexp_full_match({js('unit_price')}, "
             f"'\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*') "
             f"AND abs({num}) < 100000 THEN CAST({num} AS DECIMAL(8,3)) END")
    def present(f):
        return f"({jt(f)} IS NOT NULL AND {jt(f)} <> 'NULL')"

    return f"""
SELECT file_name, line_number,
       {js('invoice_number')} AS invoice_number, {js('stock_code')} AS stock_code,
       {js('detail')} AS detail, {ints['quantity']} AS quantity, {date} AS invoice_date,
       {price} AS unit_price, {ints['customer_id']} AS customer_id, {js('country')} AS country
FROM (SELECT * FROM purchase_staged_json WHERE json_valid(line) AND json_type(line) = 'OBJECT')
WHERE {text_ok} AND {int_ok}
  AND (NOT {present('invoice_date')} OR ({date}) IS NOT NULL)
  AND (NOT {present('unit_price')} OR ({price}) IS NOT NULL)
"""


READ_STAGED_PURCHASES_SQL = _staged_sql()
