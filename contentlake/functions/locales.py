"""Language names of the CMS and locales of the platform."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# CMS language setting values and the platform locale each one stands for.
LANGUAGE_TO_LOCALE = {
    "german": "de_DE",
    "english": "en_US",
    "francais": "fr_FR",
    "bulgarian": "bg_BG",
    "nederlands": "nl_NL",
    "italian": "it_IT",
}

LOCALE_TO_LANGUAGE = {v: k for k, v in LANGUAGE_TO_LOCALE.items()}


def _lookup(mapping: dict[str, str], col: Column) -> Column:
    m = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    return F.try_element_at(m, col)


def language_to_locale(col: Column, default: str | None = None,
                       mapping: dict[str, str] | None = None) -> Column:
    """Locale of a CMS language name; unmapped or NULL gives ``default``."""
    found = _lookup(mapping or LANGUAGE_TO_LOCALE, col)
    return F.coalesce(found, F.lit(default)) if default is not None else found


def locale_to_language(col: Column, suffix: str = "",
                       mapping: dict[str, str] | None = None) -> Column:
    """CMS language name of a locale plus ``suffix``; unmapped gives NULL."""
    found = _lookup(mapping or LOCALE_TO_LANGUAGE, col)
    return F.concat(found, F.lit(suffix)) if suffix else found


def language_code(locale: Column) -> Column:
    """The language part of a locale: the text before the first ``_``."""
    return F.substring_index(locale, "_", 1)
