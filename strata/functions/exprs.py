"""Reusable Column expressions.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation; nothing calls back into Python.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_time(micros: int | None) -> dt.datetime | None:
    """The time of ``unix_micros``. Spark gives collected timestamps in local
    time, which is ambiguous when clocks go back."""
    return None if micros is None else dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)


def all_present(cols: Sequence[str]) -> Column:
    """True when every listed column is non-NULL."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def missing_list(cols: Sequence[str]) -> Column:
    """Comma-joined names of the listed columns that are NULL, in list order."""
    return F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in cols])


def winner_order(
    event_ts: str = "event_ts",
    amount: str = "amt",
    tie_break: Sequence[str] = ("merchant", "category", "is_fraud"),
) -> list[Column]:
    """Sort order that puts the row to keep for a key first.

    Newest event first (missing times last), then the smallest amount (Spark
    sorts NaN above every number; NULL last), then the tie-break columns
    ascending in binary order. It makes deduplication reproducible when
    copies share an event time but disagree on the amount.
    """
    return [
        F.col(event_ts).desc_nulls_last(),
        F.col(amount).asc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in tie_break],
    ]


def ranked_before(
    left: str,
    right: str,
    event_ts: str = "event_ts",
    amount: str = "amt",
    tie_break: Sequence[str] = ("merchant", "category", "is_fraud"),
) -> Column:
    """True when the struct column ``left`` sorts strictly before ``right``
    under :func:`winner_order`; both structs carry the ranking fields."""
    keys = [(event_ts, True), (amount, False)] + [(c, False) for c in tie_break]
    result = F.lit(False)
    # Build from the last key backwards: before = k1 < or (k1 == and rest).
    for name, descending in reversed(keys):
        a, b = F.col(f"{left}.{name}"), F.col(f"{right}.{name}")
        if descending:
            strictly = (a.isNotNull() & b.isNull()) | (a.isNotNull() & b.isNotNull() & (a > b))
        else:
            strictly = (a.isNotNull() & b.isNull()) | (a.isNotNull() & b.isNotNull() & (a < b))
        result = strictly | (a.eqNullSafe(b) & result)
    return result


def draw_hash(tag: str | Column, rid: str | Column, seed: int = 42) -> Column:
    """Reproducible 32-bit draw for a row: the first eight hex digits of
    ``md5('<seed>:<tag>:<rid>')`` read as an unsigned integer."""
    tag_col = F.lit(tag) if isinstance(tag, str) else tag
    text = F.concat(F.lit(f"{seed}:"), tag_col, F.lit(":"), _col(rid))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def draw_threshold(p: float) -> int:
    """A row is drawn with probability ``p`` when its hash is below this."""
    return int(p * 2**32)


def parse_event_text(col: str | Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` (or with a ``T``) after trimming white
    space; any other text gives NULL instead of an error."""
    trimmed = F.regexp_replace(_col(col), r"^\s+|\s+$", "")
    shaped = trimmed.rlike(r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$")
    text = F.regexp_replace(trimmed, "T", " ")
    return F.when(shaped, F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")))


def softplus(z: str | Column) -> Column:
    """ln(1 + e^z), stable for large |z|."""
    zc = _col(z)
    return F.greatest(zc, F.lit(0.0)) + F.log1p(F.exp(-F.abs(zc)))


def sigmoid(z: str | Column) -> Column:
    """1 / (1 + e^-z), stable for large |z|."""
    zc = _col(z)
    e = F.exp(-F.abs(zc))
    return F.when(zc >= 0, 1.0 / (1.0 + e)).otherwise(e / (1.0 + e))
