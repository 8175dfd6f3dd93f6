"""128-bit UID handling.

Inside the jobs a UID is text: ``0x`` followed by 32 lower-case hex digits.
Stored values come in any case, padded with spaces or malformed, so every
reader goes through ``clean_uid``. Sources and sinks that need the 16 raw
bytes use ``uid_to_bytes`` and ``bytes_to_uid``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The all-zero UID that stands for "no user" in audit columns.
ZERO_UID = "0x" + "0" * 32

UID_PATTERN = "^0x[0-9a-f]{32}$"


def clean_uid(col: Column) -> Column:
    """Trimmed, lower-cased UID text, or NULL when it is not ``0x`` + 32 hex digits."""
    v = F.lower(F.trim(col))
    return F.when(v.rlike(UID_PATTERN), v)


def is_uid(col: Column) -> Column:
    """True when the trimmed text is a UID in any case (NULL stays NULL)."""
    return F.lower(F.trim(col)).rlike(UID_PATTERN)


def uid_to_bytes(uid: Column) -> Column:
    """16 bytes of a clean UID (the hex digits after ``0x``)."""
    return F.unhex(F.substring(uid, 3, 32))


def bytes_to_uid(raw: Column) -> Column:
    """``0x`` + lower-case hex of the bytes."""
    return F.when(raw.isNotNull(), F.concat(F.lit("0x"), F.lower(F.hex(raw))))


def derived_uid(salt: str, *parts: Column) -> Column:
    """A deterministic UID from a salt and key columns.

    It is the MD5 of the salt and the parts, so a retried task or a rerun of
    the job assigns the same UID to the same row.
    """
    key = F.concat_ws("\u001f", F.lit(salt), *[F.coalesce(p.cast("string"), F.lit("\u0000")) for p in parts])
    return F.concat(F.lit("0x"), F.md5(key))
