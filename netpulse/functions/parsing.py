"""Column expressions that parse measurement text: timestamps and numbers.

All parsing is per row and zone-free, and stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Date layouts tried in order, day first: d/M/yyyy, yyyy-M-d, d-M-yyyy.
_DATE_LAYOUTS = [
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "d/M/yyyy"),
    (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", "yyyy-M-d"),
    (r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$", "d-M-yyyy"),
]
_TIME = r"^[0-9]{1,2}[.:][0-9]{1,2}$"  # H.m or H:m
_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}(:[0-9]{2})?$"
# An optional ASCII sign, digits with at most one point, an optional exponent.
_PLAIN_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


_WHITE = " \t\r\n\f\u000b"


def strip(c: Column) -> Column:
    """Trim leading and trailing white space (no regular expression involved)."""
    return F.btrim(c, F.lit(_WHITE))


def _int(c: Column) -> Column:
    return c.try_cast("int")


def _make(y, mo, d, h, mi, s=None) -> Column:
    sec = F.lit(0) if s is None else s
    ok = h.between(0, 23) & mi.between(0, 59) & sec.between(0, 59)
    return F.when(ok, F.try_make_timestamp_ntz(y, mo, d, h, mi, sec))


def with_event_time(df: DataFrame, date_col: str, time_col: str, out: str = "ts") -> DataFrame:
    """Add ``out``: the date and time fields joined into one ``timestamp_ntz``, day first.

    The date may be d/M/yyyy, yyyy-M-d or d-M-yyyy (tried in that order; the first
    real calendar date wins), the time H.m or H:m. Otherwise the text 'date time'
    is read as ISO yyyy-MM-dd HH:mm[:ss]. Anything else is null. The result is
    wall-clock time: the session time zone never shifts it. Trimmed fields and
    their parts are staged as columns so each is computed once per row.
    """
    d, t = "_et_d", "_et_t"
    staged = df.withColumn(d, strip(F.col(date_col))).withColumn(t, strip(F.col(time_col)))
    tparts = F.split(F.translate(F.col(t), ":", "."), r"\.")
    staged = staged.withColumn(
        "_et_hm",
        F.when(
            F.col(t).rlike(_TIME),
            F.struct(_int(tparts[0]).alias("h"), _int(tparts[1]).alias("m")),
        ),
    )
    h, m = F.col("_et_hm.h"), F.col("_et_hm.m")
    slash = F.split(F.col(d), "/")
    dash = F.split(F.col(d), "-")
    tries = [
        F.when(F.col(d).rlike(_DATE_LAYOUTS[0][0]), _make(_int(slash[2]), _int(slash[1]), _int(slash[0]), h, m)),
        F.when(F.col(d).rlike(_DATE_LAYOUTS[1][0]), _make(_int(dash[0]), _int(dash[1]), _int(dash[2]), h, m)),
        F.when(F.col(d).rlike(_DATE_LAYOUTS[2][0]), _make(_int(dash[2]), _int(dash[1]), _int(dash[0]), h, m)),
    ]
    iso = F.concat_ws(" ", F.col(d), F.col(t))
    isoparts = F.split(iso, "[- :]")
    sec = F.when(F.size(isoparts) == 6, _int(isoparts[5])).otherwise(F.lit(0))
    tries.append(
        F.when(
            F.col(d).isNotNull() & F.col(t).isNotNull() & iso.rlike(_ISO),
            _make(_int(isoparts[0]), _int(isoparts[1]), _int(isoparts[2]), _int(isoparts[3]), _int(isoparts[4]), sec),
        )
    )
    return staged.withColumn(out, F.coalesce(*tries)).drop(d, t, "_et_hm")


def plain_number(c: Column) -> Column:
    """Parse a decimal-comma or decimal-point number; null unless finite and plain.

    Prefer ``with_plain_numbers`` for several columns: it stages the text so each
    step is computed once per row.
    """
    s = F.translate(strip(c), ",", ".")
    v = F.when(s.rlike(_PLAIN_NUMBER), s.try_cast("double"))
    return F.when(F.abs(v) < F.lit(float("inf")), v)


def with_plain_numbers(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add numeric columns parsed from text columns, given as ``{out: source}``.

    Per field: trim white space, turn every ',' into '.', then accept only an
    optional ASCII sign, ASCII digits with at most one point and an optional
    exponent. Anything else, and any non-finite result, is null.
    """
    staged = df
    for out, src in columns.items():
        staged = staged.withColumn(f"_pn_{out}", F.translate(strip(F.col(src)), ",", "."))
    for out in columns:
        t = F.col(f"_pn_{out}")
        staged = staged.withColumn(f"_pv_{out}", F.when(t.rlike(_PLAIN_NUMBER), t.try_cast("double")))
    for out in columns:
        v = F.col(f"_pv_{out}")
        staged = staged.withColumn(out, F.when(F.abs(v) < F.lit(float("inf")), v))
    return staged.drop(*[f"_pn_{o}" for o in columns], *[f"_pv_{o}" for o in columns])


def is_blank_text(c: Column) -> Column:
    """True for a null or empty field; a field of spaces is not blank."""
    return c.isNull() | (c == "")
