"""Typed access to JSON request bodies, kept on the JVM.

Bodies are parsed once into a VARIANT.  ``schema_of_variant`` on a field tells
an absent field (SQL NULL) from an explicit JSON null ('VOID'), a number from
numeric text, and a string from an object, which a plain ``from_json`` into a
string schema cannot do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Where a body could close a list around it.
_CLOSES_LIST = r"\}\s*\]"
_INT_TEXT = r"^-?[0-9]+\z"
_DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def json_object(body: Column | str) -> Column:
    """VARIANT of ``body`` when it is exactly one JSON object, white space around it allowed, else NULL.

    The parser stops after the first value and ignores what follows.  So the body is parsed
    inside a list, which has to close right behind it and hold nothing else.  A body that
    could close the list by itself is parsed inside an object as well, which it can't close too.

    A repeated field has its last value if ``spark.sql.variant.allowDuplicateKeys`` is set.
    """
    body = F.col(body) if isinstance(body, str) else body
    listed = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    nested = F.try_parse_json(F.concat(F.lit('{"v":'), body, F.lit("}")))
    alone = F.try_variant_get(listed, "$[1]", "variant").isNull() & (~body.rlike(_CLOSES_LIST) | nested.isNotNull())
    value = F.try_variant_get(listed, "$[0]", "variant")
    return F.when(alone & F.schema_of_variant(value).startswith("OBJECT"), value)


def _path(name: str) -> str:
    if name.replace("_", "").isalnum():
        return f"$.{name}"
    return "$['" + name.replace("'", "\\'") + "']"


class Prepared:
    """Stands for a body whose fields ``prepare`` already extracted into columns.

    Passing ``P`` instead of the VARIANT column makes every helper below read
    the extracted ``_f_<name>`` (sub-variant), ``_t_<name>`` (JSON type) and
    ``_s_<name>`` (text) columns, so each field is looked up once per row and
    the generated code stays small however many checks use it.
    """


P = Prepared()


def prepare(df: DataFrame, names: list[str], v: str = "v") -> DataFrame:
    """Extract the named fields of the VARIANT column ``v`` into helper columns."""
    names = list(dict.fromkeys(names))
    df = df.select("*", *[F.try_variant_get(F.col(v), _path(n), "variant").alias(f"_f_{n}") for n in names])
    return df.select(
        "*",
        *[F.schema_of_variant(F.col(f"_f_{n}")).alias(f"_t_{n}") for n in names],
        *[F.try_variant_get(F.col(f"_f_{n}"), "$", "string").alias(f"_s_{n}") for n in names],
    )


def field(v, name: str) -> Column:
    """The field as a VARIANT; SQL NULL when absent, a VARIANT null when JSON null."""
    if v is P:
        return F.col(f"_f_{name}")
    return F.try_variant_get(v, _path(name), "variant")


def jtype(v, name: str | None = None) -> Column:
    """JSON type of a field: NULL (absent), 'VOID' (null), 'BIGINT', 'DECIMAL(p,s)',
    'DOUBLE', 'STRING', 'BOOLEAN', 'OBJECT<...>' or 'ARRAY<...>'."""
    if v is P and name is not None:
        return F.col(f"_t_{name}")
    target = v if name is None else field(v, name)
    return F.schema_of_variant(target)


def is_absent(v: Column, name: str) -> Column:
    return field(v, name).isNull()


def is_null_or_absent(v: Column, name: str) -> Column:
    t = jtype(v, name)
    return t.isNull() | (t == "VOID")


def is_string(v: Column, name: str | None = None) -> Column:
    return F.coalesce(jtype(v, name) == "STRING", F.lit(False))


def is_number(v: Column, name: str | None = None) -> Column:
    t = jtype(v, name)
    return F.coalesce((t == "BIGINT") | t.startswith("DECIMAL") | (t == "DOUBLE") | (t == "FLOAT"), F.lit(False))


def is_whole_number(v: Column, name: str | None = None) -> Column:
    """A JSON number without a fractional part (12 or 12.0), within BIGINT."""
    t = jtype(v, name)
    target = v if name is None else field(v, name)
    as_double = F.try_variant_get(target, "$", "double")
    as_long = F.try_variant_get(target, "$", "bigint")
    numeric = (t == "BIGINT") | t.startswith("DECIMAL") | (t == "DOUBLE")
    return F.coalesce(numeric & as_long.isNotNull() & (as_double == F.floor(as_double)), F.lit(False))


def text(v, name: str | None = None) -> Column:
    """The field as text: a string's content, a number's digits, NULL for null/absent."""
    if v is P and name is not None:
        return F.col(f"_s_{name}")
    target = v if name is None else field(v, name)
    return F.try_variant_get(target, "$", "string")


def whole(v: Column, name: str | None = None) -> Column:
    """The field as BIGINT when it is a whole JSON number, else NULL."""
    target = v if name is None else field(v, name)
    return F.when(is_whole_number(v, name), F.try_variant_get(target, "$", "bigint"))


def is_truthy(v: Column, name: str) -> Column:
    """JavaScript truthiness of a field: absent, null, '', 0 and false are falsy."""
    t = jtype(v, name)
    f = field(v, name)
    falsy = (
        t.isNull()
        | (t == "VOID")
        | ((t == "STRING") & (text(v, name) == ""))
        | ((t == "BOOLEAN") & ~F.coalesce(F.try_variant_get(f, "$", "boolean"), F.lit(True)))
        | (
            ((t == "BIGINT") | t.startswith("DECIMAL") | (t == "DOUBLE"))
            & (F.try_variant_get(f, "$", "double") == 0)
        )
    )
    return ~F.coalesce(falsy, F.lit(False))


def read_as(v: Column, name: str, dtype: str) -> tuple[Column, Column]:
    """Read a field as a column type, accepting numbers sent as numeric text.

    Returns ``(value, readable)``.  Absent and JSON null read as NULL and count
    as readable; a value of the wrong kind ('n/a' for a price, 'many' for a
    quantity, an object for a name) is not readable and gives NULL.
    """
    t = jtype(v, name)
    f = field(v, name)
    s = text(v, name)
    nullish = t.isNull() | (t == "VOID")
    if dtype in ("bigint", "int"):
        from_number = F.when(is_whole_number(v, name), F.try_variant_get(f, "$", dtype))
        from_text = F.when((t == "STRING") & s.rlike(_INT_TEXT), s.try_cast(dtype))
        value = F.coalesce(from_number, from_text)
    elif dtype.startswith("decimal"):
        scale = int(dtype.split(",")[1].rstrip(")"))
        wide = F.when(is_number(v, name), F.try_variant_get(f, "$", "decimal(38,10)")).when(
            (t == "STRING") & F.trim(s).rlike(_DECIMAL_TEXT), F.trim(s).try_cast("decimal(38,10)")
        )
        value = F.round(wide, scale).try_cast(dtype)
    elif dtype == "boolean":
        value = F.when(t == "BOOLEAN", F.try_variant_get(f, "$", "boolean")).when(
            is_whole_number(v, name), F.try_variant_get(f, "$", "bigint") != 0
        )
    elif dtype == "date":
        value = F.when((t == "STRING") & s.rlike(_DATE_TEXT), s.try_cast("date"))
    elif dtype == "string":
        value = F.when(~(t.startswith("OBJECT") | t.startswith("ARRAY")), s)
    else:
        raise ValueError(f"unsupported column type {dtype}")
    readable = nullish | value.isNotNull()
    return F.when(~nullish, value), F.coalesce(readable, F.lit(False))


def read_fields(df: DataFrame, fields: list[tuple[str, str]]) -> DataFrame:
    """Add ``_v_<name>`` (typed value) and ``_ok_<name>`` (readable) for prepared fields.

    Each value is computed once in its own projection; checks that follow
    refer to the columns instead of repeating the expression.
    """
    cols = []
    for name, dtype in fields:
        value, ok = read_as(P, name, dtype)
        cols += [value.cast(dtype).alias(f"_v_{name}"), ok.alias(f"_ok_{name}")]
    return df.select("*", *cols)
