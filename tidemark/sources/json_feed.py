"""The JSON Lines web feed: one order line per JSON object.

Lines are checked and parsed with Spark's own JSON functions.  A line is a
record when, without surrounding white space, it is one complete JSON
object; empty lines and malformed ones (truncated lines, arrays, scalars,
duplicate keys) are quarantined with their file and a reason, never loaded
and never lost.  Fields bind by name: a field feeds the layer column equal to
its name lower-cased with spaces and hyphens turned into ``_``.  Strings keep
their exact value, numbers keep their text as written, and ``row_id`` is a
bigint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.sources.tables import ORDER_LINE_COLUMNS

# A JSON string, with the number that follows where it is the key of one.  Strings are matched
# whole and possessively, so a line is passed over once and a long text needs no stack.
_STRING_OR_NUMBER_MEMBER = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"(?:\s*:\s*-?[0-9][0-9.eE+\-]*)?+'


def _trimmed(line: Column) -> Column:
    return F.trim(line, F.lit(" \t\r\n"))


def line_reason(line: str | Column = "line") -> Column:
    """NULL for a complete JSON object, else 'empty' or 'malformed'."""
    raw = F.col(line) if isinstance(line, str) else line
    t = _trimmed(raw)
    # As the first of two array elements, the line can hold one value and nothing after it.
    alone = F.try_parse_json(F.concat(F.lit("["), t, F.lit(",0]"))).try_cast("array<variant>")
    is_object = t.startswith("{") & t.endswith("}") & F.coalesce(F.size(alone) == 2, F.lit(False))
    return (
        F.when(raw.isNull() | (t == ""), F.lit("empty"))
        .when(~is_object, F.lit("malformed"))
    )


def split_feed(json_records: DataFrame, line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """(good lines, quarantined lines with ``reason``), one pass each."""
    marked = json_records.withColumn("reason", line_reason(line_col))
    good = marked.where(F.col("reason").isNull()).drop("reason")
    bad = marked.where(F.col("reason").isNotNull())
    return good, bad


def _normalized(key: Column) -> Column:
    return F.translate(F.lower(key), " -", "__")


def feed_records(json_records: DataFrame, line_col: str = "line",
                 columns: list[str] | None = None) -> DataFrame:
    """Parse the good lines into layer columns (all text, ``row_id`` bigint).

    Keeps every other input column (such as ``source_file``).  A missing field
    or a JSON null gives NULL; unknown fields are dropped.
    """
    columns = columns or ORDER_LINE_COLUMNS
    good, _ = split_feed(json_records, line_col)
    line = F.col(line_col)
    # Spark renders numbers in canonical form (2.50 as 2.5), so a member whose
    # value looks like a decimal number takes its text as written from the line
    # instead; only those members pay for the extra scan of the line.
    def written(e: Column) -> Column:
        member = F.concat(F.lit('"'), e["key"], F.lit('"'))
        found = F.regexp_extract_all(line, F.lit(_STRING_OR_NUMBER_MEMBER), F.lit(0))
        # A nested member of the same name has another value, unless it is the same number.
        same = lambda m: F.trim(F.substring_index(m, ":", -1)).try_cast("double").cast("string").eqNullSafe(e["value"])
        number = F.get(F.filter(found, lambda m: m.startswith(member) & same(m)), 0)
        decimal = e["value"].rlike(r"^-?[0-9][0-9]*[.eE]")
        return F.when(decimal, F.coalesce(F.trim(F.substring_index(number, ":", -1)), e["value"])).otherwise(e["value"])

    # Values are settled once per member; the same steps spelled out for every column take about twice the time.
    members = good.withColumn("__m", F.map_entries(F.from_json(line, "map<string,string>")))
    parsed = members.withColumns({"__names": F.transform("__m.key", _normalized), "__values": F.transform("__m", written)})

    def field(name: str) -> Column:
        value = F.get("__values", F.array_position("__names", name).cast("int") - 1)
        return value.try_cast("bigint") if name == "row_id" else value

    keep = [c for c in json_records.columns if c != line_col]
    return parsed.select(*[field(c).alias(c) for c in columns], *keep)


def field_coverage(json_records: DataFrame, line_col: str = "line") -> DataFrame:
    """Per top-level field name of the object lines: how often it has a value.

    ``present`` (non-null value), ``null_values`` (JSON null),
    ``number_values`` (a JSON number) and ``objects`` (all object lines).
    """
    good, _ = split_feed(json_records, line_col)
    v = good.select(F.try_parse_json(_trimmed(F.col(line_col))).alias("v"))
    fields = v.select(F.explode(F.col("v").cast("map<string,variant>")).alias("field", "value"))
    kind = F.schema_of_variant("value")
    per_field = fields.groupBy("field").agg(
        F.count(F.when(~F.is_variant_null("value"), 1)).alias("present"),
        F.count(F.when(F.is_variant_null("value"), 1)).alias("null_values"),
        F.count(F.when(kind.rlike("^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)"), 1)).alias("number_values"),
    )
    total = v.agg(F.count(F.lit(1)).alias("objects"))
    return per_field.crossJoin(F.broadcast(total))
