"""Typed reads from dynamic JSON held as Spark VARIANT values.

Raw events are parsed once with ``try_parse_json``; every field is then read
from the variant with these helpers. They keep apart what a fixed
``from_json`` schema would blur: a missing key, a key holding JSON null, and
a key holding a value of the wrong type.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUMERIC_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL)"
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def try_cast(c: Column | str, to: str) -> Column:
    """Cast that gives NULL instead of failing."""
    return (F.col(c) if isinstance(c, str) else c).try_cast(to)


def int_div(c: Column, n: int) -> Column:
    """Exact floor division of a long (no detour through double or decimal)."""
    return F.call_function("div", c, F.lit(n)) - F.when(c % F.lit(n) < 0, F.lit(1)).otherwise(F.lit(0))


def path(*keys: str) -> str:
    """A variant path; keys containing dots are literal keys, not nesting."""
    out = "$"
    for key in keys:
        if "." in key or "'" in key or " " in key:
            out += "['" + key.replace("'", "\\'") + "']"
        else:
            out += "." + key
    return out


@dataclass(frozen=True)
class Fields:
    """Top-level fields of a VARIANT, read by ``read_fields`` into the struct ``column``; ``get`` takes it like the VARIANT.

    ``inner`` holds the fields of those objects among them that were read the same way.
    """

    column: str
    inner: dict[str, Fields] = field(default_factory=dict)


def read_fields(df: DataFrame, v: str, names: Sequence[str], column: str = "_fields") -> DataFrame:
    """Add the named top-level fields of the VARIANT ``v`` as the struct ``column``.

    One pass over the object finds them all, where each ``get`` would search it again.
    """
    return compute_once(df, **{column: F.col(v).try_cast(_variants(names))})


def read_inner_fields(df: DataFrame, column: str, names: dict[str, Sequence[str]]) -> tuple[DataFrame, Fields]:
    """Read the named fields of objects inside the struct ``column`` by ``read_fields``, each object in one pass."""
    inner = {name: Fields(f"{column}_{name}") for name in names}
    return compute_once(df, **{inner[name].column: F.col(column)[name].try_cast(_variants(names[name])) for name in names}), Fields(column, inner)


def _variants(names: Sequence[str]) -> str:
    return f"struct<{', '.join(f'`{name}`: variant' for name in names)}>"


def get(v: Column | Fields, *keys: str) -> Column:
    """The variant at ``keys``; SQL NULL when absent, variant null for JSON null."""
    if isinstance(v, Fields):
        if len(keys) > 1 and keys[0] in v.inner:
            return get(v.inner[keys[0]], *keys[1:])
        found = F.col(v.column)[keys[0]]
        return get(found, *keys[1:]) if len(keys) > 1 else found
    return F.try_variant_get(v, path(*keys), "variant")


def present(v: Column | Fields, *keys: str) -> Column:
    """True when the key exists, even holding JSON null."""
    return get(v, *keys).isNotNull()


def vtype(x: Column) -> Column:
    """Type name of a variant value: STRING, BIGINT, DECIMAL(p,s), OBJECT<...>, VOID..."""
    return F.schema_of_variant(x)


def is_string(x: Column) -> Column:
    return F.coalesce(vtype(x) == F.lit("STRING"), F.lit(False))


def is_number(x: Column) -> Column:
    return F.coalesce(vtype(x).rlike(NUMERIC_TYPES), F.lit(False))


def is_integer(x: Column) -> Column:
    return F.coalesce(vtype(x).isin("BIGINT", "INT", "SMALLINT", "TINYINT")
                      | vtype(x).startswith("DECIMAL(") & vtype(x).endswith(",0)"),
                      F.lit(False))


def is_true(x: Column) -> Column:
    """JSON ``true``; anything else (missing, null, 1, "true") is false."""
    return F.coalesce((vtype(x) == F.lit("BOOLEAN"))
                      & F.try_variant_get(x, "$", "boolean"), F.lit(False))


def is_object(x: Column) -> Column:
    return F.try_variant_get(x, "$", "struct<>").isNotNull()  # its type would name every field inside


def text(x: Column) -> Column:
    """Text of a value as sent: strings unquoted, numbers as text, objects as JSON."""
    return F.try_variant_get(x, "$", "string")


def string_or_null(x: Column) -> Column:
    """The value when it is a JSON string, else NULL."""
    return F.when(is_string(x), text(x))


def number(x: Column) -> Column:
    """A JSON number as double; NULL for anything else, numeric text included."""
    return F.when(is_number(x), F.try_variant_get(x, "$", "double"))


def to_float(x: Column) -> Column:
    """A number, or text holding a decimal number, as double; else NULL."""
    t = text(x)
    return (F.when(is_number(x), F.try_variant_get(x, "$", "double"))
            .when(is_string(x) & t.rlike(DECIMAL_TEXT), try_cast(t, "double")))


def to_int(x: Column) -> Column:
    """Integer coercion: integers as is, fractions truncated toward zero,
    integer text parsed, true as 1 and false as 0; anything else NULL."""
    t = text(x)
    return (F.when(is_number(x), F.try_variant_get(x, "$", "bigint"))
            .when(is_string(x) & t.rlike(INTEGER_TEXT), try_cast(t, "bigint"))
            .when(vtype(x) == F.lit("BOOLEAN"),
                  F.when(F.try_variant_get(x, "$", "boolean"), F.lit(1)).otherwise(F.lit(0))
                  .cast("bigint")))


def parse_once(df: DataFrame, text_col: str, name: str = "v") -> DataFrame:
    """Add the parsed VARIANT ``name`` and the first character ``<name>_lead``
    of ``text_col``.

    Filters on a parsed value would otherwise be pushed below the parse and
    evaluate it a second time (Catalyst inlines the expression into the
    pushed condition). Producing the parse through a one-row generator keeps
    filters above it, so each value is parsed exactly once.
    """
    raw = F.col(text_col)
    # The parser stops after the first document, so the text is parsed as the
    # first of two array elements. Only if the text is one whole document does
    # its checksum come second.
    check = F.crc32(raw.cast("binary"))
    wrapped = F.try_parse_json(F.concat(F.lit("["), raw, F.lit(","), check.cast("string"), F.lit("]")))
    both = df.select("*", F.inline(F.array(F.struct(wrapped.alias("_wrapped")))))
    whole = F.try_variant_get("_wrapped", "$[1]", "bigint") == check
    parsed = F.struct(F.when(whole, F.try_variant_get("_wrapped", "$[0]", "variant")).alias(name),
                      first_char(raw).alias(f"{name}_lead"))
    return both.select("*", F.inline(F.array(parsed))).drop("_wrapped")


def parse_whole(text: Column) -> Column:
    """The VARIANT of a text that is one JSON document, else NULL: trailing text counts as an error here too."""
    check = F.crc32(text.cast("binary"))
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), check.cast("string"), F.lit("]")))
    return F.get(F.transform(F.array(wrapped), lambda w: F.when(F.try_variant_get(w, "$[1]", "bigint") == check, F.try_variant_get(w, "$[0]", "variant"))), F.lit(0))


#: A number outside strings, behind everything that is none.
NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'
#: Marks numbers that were made strings; a private character that texts don't hold before a number.
MARK = "\ue000"


def as_sent(v: Column | Fields, raw: Column, jpath: Column, *keys: str) -> Column:
    """A field's text as sent: strings unquoted; numbers, objects and arrays
    as their JSON text in the order sent. Other values than strings and
    integers are read back from the raw text at ``jpath`` (``$`` or ``$[i]`` for
    an array element). Reading would rewrite numbers (``1.50`` as ``1.5``), so they
    are made strings first. Such values are rare, so the raw text is only
    re-read for them."""
    x = get(v, *keys)
    place = F.concat(jpath, F.lit("." + ".".join(keys)))
    quoted = F.regexp_replace(raw, NUMBER, f'$1"{MARK}$2"')
    found = F.regexp_replace(F.call_function("get_json_object", quoted, place), f'"?{MARK}([0-9.eE+-]+)"?', "$1")
    whole = F.coalesce(vtype(x) == F.lit("BIGINT"), F.lit(False))  # 200.00 is kept as an integer too, but as a decimal one
    return (F.when(is_string(x) | whole, text(x))
            .when(x.isNotNull() & ~F.coalesce(F.is_variant_null(x), F.lit(False)), found))


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a one-row generator, so filters on them
    stay above and do not re-evaluate the expressions."""
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))


def first_char(raw: Column) -> Column:
    """First non-blank character of a JSON text, to tell objects from arrays
    without walking the parsed value."""
    return F.regexp_extract(raw, r"^[ \t\r\n]*(.)", 1)
