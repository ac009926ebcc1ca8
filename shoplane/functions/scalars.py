"""Column expressions shared by the jobs.

All are built-in Spark SQL expressions, so they run inside whole-stage code
generation with no Python in the row path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def or_default(c: Column | str, fallback: Column) -> Column:
    """JavaScript ``a || b`` for text: NULL and '' fall through to ``fallback``."""
    c = col(c)
    return F.when(c.isNull() | (c == ""), fallback).otherwise(c)


def parse_amount(c: Column | str) -> Column:
    """``parseFloat`` on text: the decimal number that starts it ('12.5kg' is 12.5), else NULL."""
    lead = F.regexp_extract(col(c), r"^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))", 1)
    return F.when(lead != "", lead.try_cast("decimal(38,10)"))


def money_text(c: Column | str) -> Column:
    """Two decimals, no thousands separator, '' for NULL (half-up rounding)."""
    return F.coalesce(F.round(col(c), 2).cast("decimal(38,2)").cast("string"), F.lit(""))


def long_date(c: Column | str) -> Column:
    """English long date such as 'June 03, 2025'; '' for NULL."""
    return F.coalesce(F.date_format(col(c), "MMMM dd, yyyy"), F.lit(""))


_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def epoch_millis(ts: Column | str) -> Column:
    """Milliseconds since the epoch of a UTC wall-clock timestamp, truncated.

    Computed as a wall-clock difference, so the session time zone plays no part.
    """
    return F.timestamp_diff("MILLISECOND", F.expr(_EPOCH), col(ts).cast("timestamp_ntz"))


def order_number(ts: Column | str) -> Column:
    """'ORD-' followed by the epoch milliseconds of the request time."""
    return F.concat(F.lit("ORD-"), epoch_millis(ts).cast("string"))


def audit_time(ts: Column | str) -> Column:
    """A write time as stored: cut to whole seconds (wall-clock arithmetic, no time zone)."""
    seconds = F.timestamp_diff("SECOND", F.expr(_EPOCH), col(ts).cast("timestamp_ntz"))
    return F.timestamp_add("SECOND", seconds, F.expr(_EPOCH))


def address_line2(address2: Column, city: Column, province: Column, zipcode: Column, country: Column) -> Column:
    """'[Address2, ]city, province zip, country', keeping separators around empty parts.

    Inputs are expected to be '' rather than NULL for missing parts.
    """
    head = F.when(address2 != "", F.concat(address2, F.lit(", "))).otherwise(F.lit(""))
    return F.concat(head, city, F.lit(", "), province, F.lit(" "), zipcode, F.lit(", "), country)


def asset_public_id(url: Column | str) -> Column:
    """Hosting-service asset id of an image URL.

    The path segments after the first segment equal to 'upload' (all segments
    when there is none), joined with '/', with the last one cut at its first dot.
    """
    parts = F.split(col(url), "/", -1)
    at = F.array_position(parts, "upload")
    taken = F.when(at > 0, F.slice(parts, at + 1, F.greatest(F.size(parts) - at, F.lit(0)))).otherwise(parts)
    last = F.element_at(taken, -1)
    head = F.slice(taken, 1, F.greatest(F.size(taken) - 1, F.lit(0)))
    trimmed_last = F.substring_index(last, ".", 1)
    return F.when(
        F.size(taken) > 0, F.array_join(F.concat(head, F.array(trimmed_last)), "/")
    ).otherwise(F.lit(""))


def face_image_path(filename: Column, ts: Column) -> Column:
    """'/ID_uploads/' + epoch milliseconds + the file's extension from its last dot; NULL without a file."""
    ext = F.when(F.instr(filename, ".") > 0, F.regexp_extract(filename, r"(\.[^.]*)$", 1)).otherwise(F.lit(""))
    return F.when(
        filename.isNotNull(), F.concat(F.lit("/ID_uploads/"), epoch_millis(ts).cast("string"), ext)
    )


def normalize_email(c: Column | str) -> Column:
    """Lower case, without trimming."""
    return F.lower(col(c))


def path_key(c: Column | str, positive: bool = True) -> Column:
    """A path id read as a whole number: digits only after trimming spaces (and above 0
    unless ``positive`` is false); else NULL."""
    t = F.btrim(col(c), F.lit(" "))
    n = F.when(t.rlike(r"^[0-9]+\z"), t.try_cast("bigint"))
    return F.when(n > 0, n) if positive else n


def html_escape(c: Column | str) -> Column:
    """Escape the five HTML special characters; NULL becomes ''."""
    c = F.coalesce(col(c).cast("string"), F.lit(""))
    for raw, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;")):
        c = F.replace(c, F.lit(raw), F.lit(entity))
    return c
