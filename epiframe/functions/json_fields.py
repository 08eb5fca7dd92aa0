"""Typed access to fields of a JSON object held as text.

Feed records bind JSON keys by name and must tell an absent key from a key
holding null, and a quoted number from a number. Parsing the body once into a
VARIANT keeps both distinctions and stays inside the JVM: `schema_of_variant`
names a value's JSON type and `try_variant_get` casts without failing.

`with_fields` materialises, per key, the value's sub-variant, its JSON type
and its text (when it is a string) in their own projections, so every check
and cast afterwards reads plain columns instead of walking the object again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import DECIMAL
from .numbers import DECIMAL_TEXT, INTEGER_TEXT

_INTEGRAL = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def parse_body(body: Column | str, keys: list[str]) -> Column:
    """Body text as a VARIANT; NULL when the whole of it is not one JSON value.

    The parser stops at the end of the first value and ignores what follows. Where the
    first closing brace ends the body, nothing can follow, and the body is parsed as it is.
    Otherwise the parser is given an array of the body and the body's length: only if the
    body is one value are there exactly two elements, the second being that length.

    Of a key that an object repeats, the last value counts. The parser refuses such
    objects, so those alone are read again for their `keys`.
    """
    body = F.col(body) if isinstance(body, str) else body
    flat = F.octet_length(F.substring_index(body, "}", 1)) + 1 == F.octet_length(body)
    size = F.length(body)
    pair = F.concat(F.lit("["), body, F.lit(","), size.cast("string"), F.lit("]"))
    both = F.try_parse_json(pair)
    whole = (F.try_variant_get(both, "$[1]", "bigint") == size) & F.try_variant_get(both, "$[2]", "variant").isNull()
    parsed = F.when(flat, F.try_parse_json(body)).when(whole, F.try_variant_get(both, "$[0]", "variant"))
    parts = F.from_json(pair, "array<string>")
    last = F.from_json(body, ", ".join(f"`{k}` variant" for k in keys))
    return F.coalesce(parsed, F.when((F.size(parts) == 2) & (F.get(parts, F.lit(1)) == size.cast("string")), F.try_parse_json(F.to_json(last))))


def is_object(body: Column | str, parsed: Column | str) -> Column:
    """True when the body parsed and is a JSON object."""
    body = F.col(body) if isinstance(body, str) else body
    parsed = F.col(parsed) if isinstance(parsed, str) else parsed
    return parsed.isNotNull() & body.rlike(r"^[ \t\r\n]*\{")


def with_fields(df: DataFrame, parsed: str, keys: list[str]) -> DataFrame:
    """Add `_v_<key>` (the value as a VARIANT; NULL when the key is absent),
    `_t_<key>` (its JSON type, such as STRING, BIGINT, DECIMAL(3,1), DOUBLE or
    VOID for null) and `_s_<key>` (its text when it is a JSON string)."""
    values = df.select("*", *[F.variant_get(parsed, f"$.{k}", "variant").alias(f"_v_{k}") for k in keys])
    typed = values.select("*", *[F.schema_of_variant(f"_v_{k}").alias(f"_t_{k}") for k in keys])
    return typed.select(
        "*",
        *[
            F.when(F.col(f"_t_{k}") == "STRING", F.try_variant_get(f"_v_{k}", "$", "string")).alias(f"_s_{k}")
            for k in keys
        ],
    )


class Field:
    """One key of a parsed JSON object, read from the columns `with_fields` adds."""

    def __init__(self, key: str):
        self.key = key
        self.raw = F.col(f"_v_{key}")
        self.json_type = F.col(f"_t_{key}")
        self.string = F.col(f"_s_{key}")

    @property
    def absent(self) -> Column:
        return self.raw.isNull()

    @property
    def present(self) -> Column:
        return self.raw.isNotNull()

    @property
    def is_null(self) -> Column:
        """Present with the JSON value null."""
        return F.coalesce(self.json_type == "VOID", F.lit(False))

    @property
    def has_value(self) -> Column:
        """Present and not null."""
        return self.present & ~self.is_null

    @property
    def is_string(self) -> Column:
        return F.coalesce(self.json_type == "STRING", F.lit(False))

    @property
    def is_integer(self) -> Column:
        return F.coalesce(self.json_type.isin(*_INTEGRAL), F.lit(False))

    @property
    def is_number(self) -> Column:
        """Any JSON number, integral or not."""
        t = self.json_type
        return F.coalesce(
            t.isin(*_INTEGRAL) | t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT"),
            F.lit(False),
        )

    def text(self) -> Column:
        """The value if it is a JSON string, exactly as sent; else NULL."""
        return self.string

    def integer(self, type_name: str = "int") -> Column:
        """A JSON integer, or a string of an optional minus and digits, that fits
        `type_name`; else NULL."""
        s = self.string
        return F.when(self.is_integer, F.try_variant_get(self.raw, "$", type_name)).when(
            s.rlike(INTEGER_TEXT), s.try_cast(type_name)
        )

    def decimal(self) -> Column:
        """A JSON number, or a string holding a plain decimal number, as
        decimal(28,10); NULL when it is neither or does not fit."""
        s = self.string
        return F.when(self.is_number, F.try_variant_get(self.raw, "$", DECIMAL)).when(
            s.rlike(DECIMAL_TEXT), s.try_cast(DECIMAL)
        )

    def is_numeric(self) -> Column:
        """A JSON number or a string holding a plain decimal number."""
        return self.is_number | F.coalesce(self.string.rlike(DECIMAL_TEXT), F.lit(False))
