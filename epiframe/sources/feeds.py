"""Landed feed records to typed rows, with the reasons a load would refuse them.

A landing holds one row per feed record: the file it came from (`src_file`),
its position there (`line_no`), when the file landed (`landed_at`) and the raw
JSON object (`body`). Feed order is (landed_at, src_file, line_no); it decides
which record of a key is "first". Parsing is narrow (no shuffle) and each body
is parsed once into a VARIANT.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.arrays import labels_where
from ..functions.json_fields import Field, is_object, parse_body, with_fields
from ..functions.weeks import WEEK_LABEL, parse_iso_date
from ..schemas import (
    CASE_WEEKS,
    HOSPITAL_REQUIRED,
    ICU_WEEKS,
    WEEKLY_OPTIONAL,
    WEEKLY_REQUIRED,
    names,
)

_JSON = "_json"
_OBJ = "_is_object"


def _reasons(is_obj: Column, checks: list[tuple[str, Column]]) -> Column:
    """Sorted reason codes; `bad_json` alone when the body is not an object."""
    return F.when(~is_obj, F.array(F.lit("bad_json"))).otherwise(labels_where(checks))


def fence(df: DataFrame) -> DataFrame:
    """Emit each row through a one-element generator.

    Filters on a generator's output are not pushed below it, so predicates on
    parsed fields stay after the parse instead of being pushed into the scan,
    where they would parse every body a second time."""
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))


def _with_parsed(landing: DataFrame, keys: list[str]) -> DataFrame:
    parsed = landing.withColumn(_JSON, parse_body("body", keys))
    parsed = parsed.withColumn(_OBJ, is_object("body", _JSON))
    return with_fields(parsed, _JSON, keys)


def parse_weekly_records(landing: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Weekly feed records with the 11 case_weeks fields typed, `parse_ok`, and
    `reasons` (sorted refusal codes, empty when the record is valid).

    Integers accept JSON integers and digit strings within the int range, the
    rate accepts numbers and numeric strings, text takes JSON strings as sent.
    Columns named in `keep` (such as the raw `body`) are passed through.
    """
    keys = WEEKLY_REQUIRED + WEEKLY_OPTIONAL
    df = _with_parsed(landing, keys)
    obj = F.col(_OBJ)
    f = {k: Field(k) for k in keys}
    typed = {}
    for name, type_name in CASE_WEEKS:
        if type_name == "string":
            typed[name] = f[name].text()
        elif type_name == "int":
            typed[name] = f[name].integer("int")
        else:
            typed[name] = f[name].decimal()
    text_len = {k: F.char_length(f[k].text()) for k in ("country_code", "continent", "indicator", "source", "note")}
    checks = [(f"missing_{k}", f[k].absent) for k in WEEKLY_REQUIRED]
    checks += [
        (f"bad_{k}", f[k].has_value & typed[k].isNull())
        for k in ("population", "weekly_count", "cumulative_count")
    ]
    checks += [
        ("bad_rate", f["rate_14_day"].has_value & ~f["rate_14_day"].is_numeric()),
        ("long_country_code", text_len["country_code"] > 3),
        (
            "long_text",
            (text_len["continent"] > 255)
            | (text_len["indicator"] > 255)
            | (text_len["source"] > 255)
            | (text_len["note"] > 255),
        ),
        (
            "bad_year_week",
            f["year_week"].has_value & ~F.coalesce(f["year_week"].text().rlike(WEEK_LABEL), F.lit(False)),
        ),
    ]
    return fence(
        df.select(
            "src_file",
            "line_no",
            "landed_at",
            obj.alias("parse_ok"),
            *[F.when(obj, typed[n]).alias(n) for n in names(CASE_WEEKS)],
            _reasons(obj, checks).alias("reasons"),
            *keep,
        )
    )


def parse_hospital_records(landing: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Hospital feed records with the seven icu_weeks fields typed, `parse_ok`,
    and `reasons` (sorted refusal codes, empty when valid).

    `date` must be text `YYYY-MM-DD` naming a real day; `value` a JSON number or
    a string holding a decimal number. A key field (country, indicator,
    year_week) that is null, or not text, is refused as `null_key`: the stored
    key must be complete text.
    """
    df = _with_parsed(landing, names(ICU_WEEKS))
    obj = F.col(_OBJ)
    f = {k: Field(k) for k in names(ICU_WEEKS)}
    typed = {
        "country": f["country"].text(),
        "indicator": f["indicator"].text(),
        "date": parse_iso_date(f["date"].text()),
        "year_week": f["year_week"].text(),
        "value": f["value"].decimal(),
        "source": f["source"].text(),
        "url": f["url"].text(),
    }
    checks = [(f"missing_{k}", f[k].absent) for k in HOSPITAL_REQUIRED]
    checks += [
        (
            "null_key",
            (f["country"].present & ~f["country"].is_string)
            | (f["indicator"].present & ~f["indicator"].is_string)
            | (f["year_week"].present & ~f["year_week"].is_string),
        ),
        ("bad_date", f["date"].has_value & typed["date"].isNull()),
        ("bad_value", f["value"].has_value & ~f["value"].is_numeric()),
    ]
    return fence(
        df.select(
            "src_file",
            "line_no",
            "landed_at",
            obj.alias("parse_ok"),
            *[F.when(obj, typed[n]).alias(n) for n in names(ICU_WEEKS)],
            _reasons(obj, checks).alias("reasons"),
            *keep,
        )
    )


def scan_weekly_json(landing: DataFrame) -> DataFrame:
    """Every landed weekly record (repeats included) as typed case_weeks fields,
    keeping `src_file`, `line_no` and `landed_at` for first-in-feed rules."""
    return parse_weekly_records(landing).drop("reasons")


def scan_hospital_json(landing: DataFrame) -> DataFrame:
    """Every landed hospital record (repeats included) as typed icu_weeks fields."""
    return parse_hospital_records(landing).drop("reasons")


def distinct_records(parsed: DataFrame) -> DataFrame:
    """One row per (src_file, line_no). Rows equal there are copies, and every
    column here is computed from the row alone, so the copies are equal in all
    columns and a plain `distinct` (a hash aggregate with a map-side phase)
    removes them. Project before calling this: it shuffles what it is given."""
    return parsed.distinct()


def conform_records(parsed: DataFrame) -> DataFrame:
    """`src_file, line_no, valid, reasons` per distinct record."""
    checked = parsed.select("src_file", "line_no", (F.size("reasons") == 0).alias("valid"), "reasons")
    return distinct_records(checked)


def valid_records(parsed: DataFrame, distinct: bool = True) -> DataFrame:
    """Records that a load accepts, without their reasons; exact copies removed
    unless `distinct` is false (a later per-key minimum removes them anyway)."""
    valid = parsed.where(F.size("reasons") == 0).drop("reasons", "parse_ok")
    return distinct_records(valid) if distinct else valid


def snapshot_date(src_file: Column | str) -> Column:
    """The snapshot date written `snap-YYYYMMDD` in a landed file path."""
    c = F.col(src_file) if isinstance(src_file, str) else src_file
    digits = F.regexp_extract(c, r"snap-([0-9]{8})", 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))
