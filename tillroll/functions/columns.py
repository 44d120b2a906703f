"""Column expressions used by the ingest and reporting jobs.

Everything here returns a native Spark ``Column`` so that it stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Text that looks exactly like yyyy-MM-dd; anything else is not a date.
ISO_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def canonical_id(c: ColumnOrName) -> Column:
    """Normalise an id held as number or text to canonical decimal text.

    The value is truncated toward zero to a whole number and written without
    a fraction or leading zeros: ``1001.0`` gives ``"1001"``, ``-1.7`` gives
    ``"-1"``, ``"007"`` gives ``"7"``. NULL, NaN, infinity and text that is no
    number give NULL. Going through ``decimal(38,18)`` keeps ids beyond the
    32-bit range intact.
    """
    return (
        _col(c)
        .try_cast("decimal(38,18)")
        .try_cast("bigint")
        .cast("string")
    )


def parse_list_text(c: ColumnOrName) -> Column:
    """Read a list literal such as ``['1005','2022']`` into ``array<string>``.

    Single or double quotes are both accepted, blanks around elements are
    ignored and unquoted numbers become their text, leading zeros included, so
    ``['1005', '2022']`` and ``[1005,2022]`` give the same array. ``[]`` gives an empty array;
    NULL, empty text and text that is not a list give NULL.
    """
    bare = F.regexp_replace(_col(c), "([0-9]+)", "'$1'")
    text = F.when(_col(c).rlike(r"\A[\[\]0-9, ]*\z"), bare).otherwise(_col(c))
    return F.from_json(text, "array<string>", {"allowSingleQuotes": "true"})


def parse_iso_date(c: ColumnOrName) -> Column:
    """Turn ``yyyy-MM-dd`` text into a date; any other text gives NULL.

    Impossible dates (``2024-02-30``), short fields (``2024-1-2``), other
    layouts and text with a time part all give NULL instead of failing.
    """
    text = _col(c)
    # Once the layout is fixed by the pattern, a plain cast parses it; the
    # cast gives NULL for days that do not exist.
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def utc_date(c: ColumnOrName) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    days = F.floor(F.unix_micros(_col(c)) / F.lit(micros_per_day)).cast("int")
    return F.date_from_unix_date(days)


def line_value(price: ColumnOrName, quantity: ColumnOrName) -> Column:
    """Value of a sale line: unit price times quantity, NULL if either is."""
    return _col(price) * _col(quantity)


def month_start(c: ColumnOrName) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(c), "month")


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """``numerator / denominator``, NULL when either is NULL or the base is 0."""
    den = _col(denominator)
    return F.when(den != 0, _col(numerator) / den)


def growth(current: ColumnOrName, base: ColumnOrName) -> Column:
    """Relative change ``current / base - 1``; NULL when undefined."""
    return ratio(current, base) - F.lit(1.0)
