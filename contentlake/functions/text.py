"""Text expressions: slugs, names, labels, patterns and body rewrites.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that PHP's trim removes and Spark's trim keeps.
WHITESPACE = " \t\r\n"


def trim_spaces(col: Column) -> Column:
    """Trim only the space character at both ends."""
    return F.btrim(col, F.lit(" "))


def name_key(col: Column) -> Column:
    """Comparison key of aliases, usernames and titles: trimmed, lower case."""
    return F.lower(F.trim(col))


def is_blank(col: Column) -> Column:
    """NULL or empty after trimming spaces (the only two forms of missing text)."""
    return col.isNull() | (F.trim(col) == "")


def slugify(col: Column) -> Column:
    """Lower-case text whose runs outside ``a-z0-9`` become one ``-``, ends trimmed of ``-``."""
    dashed = F.regexp_replace(F.lower(col), "[^a-z0-9]+", "-")
    return F.regexp_replace(dashed, "^-+|-+$", "")


def split_last_space(col: Column) -> tuple[Column, Column]:
    """(first, last) of a name split at its last space after trimming spaces.

    A single word is the last name with an empty first name; NULL or empty
    text gives two empty strings.
    """
    s = F.coalesce(trim_spaces(col), F.lit(""))
    last = F.substring_index(s, " ", -1)
    has_space = F.instr(s, " ") > 0
    first = F.when(has_space, F.substr(s, F.lit(1), F.length(s) - F.length(last) - 1))
    return F.coalesce(first, F.lit("")), last


def split_first_space(col: Column) -> tuple[Column, Column]:
    """(first, last) of a name split at its first space after trimming spaces."""
    s = F.coalesce(trim_spaces(col), F.lit(""))
    pos = F.instr(s, " ")
    first = F.when(pos > 0, F.substring_index(s, " ", 1)).otherwise(F.lit(""))
    last = F.when(pos > 0, F.substr(s, pos + 1, F.length(s))).otherwise(s)
    return first, last


def compose_label(*cols: Column) -> Column:
    """Space-joined parts with NULLs skipped, trimmed of spaces."""
    return trim_spaces(F.concat_ws(" ", *cols))


def fill_pattern(pattern: str, values: Sequence[tuple[str, Column]]) -> Column:
    """Replace ``[#name#]`` placeholders of a pattern in the given order; NULL counts as ''."""
    out = F.lit(pattern)
    for name, value in values:
        out = F.replace(out, F.lit(f"[#{name}#]"), F.coalesce(value, F.lit("")))
    return out


def count_occurrences(text: Column, token: str) -> Column:
    """Non-overlapping occurrences of a literal token, counted left to right."""
    removed = F.replace(text, F.lit(token), F.lit(""))
    return ((F.length(text) - F.length(removed)) / len(token)).cast("long")


@dataclass(frozen=True)
class Rule:
    """One literal, case-sensitive replacement, optionally limited to rows where ``when`` holds."""

    old: str
    new: str
    when: Column | None = None


def apply_rules(text: Column, rules: Sequence[Rule]) -> Column:
    """Apply replacement rules in order, each to the result of the previous one.

    A conditional rule replaces the token by itself on other rows, so the
    expression grows linearly with the number of rules.
    """
    out = text
    for r in rules:
        new = F.lit(r.new) if r.when is None else F.when(r.when, F.lit(r.new)).otherwise(F.lit(r.old))
        out = F.replace(out, F.lit(r.old), new)
    return out


# Legacy widget and option names in page bodies and what replaces them, in the
# order the upgrade applies them. Later rules see earlier results, so
# '"document_id":' ends as '"page_alias":'.
LEGACY_BODY_RULES: tuple[Rule, ...] = (
    Rule("base.Core.ShowWidgetPrefilled", "base.Core.GoToPage"),
    Rule("base.Core.GoToWidget", "base.Core.GoToPage"),
    Rule('"document_id":', '"page_id":'),
    Rule('"action_document_id":', '"action_page_id":'),
    Rule("paginate_default_page_size", "paginate_page_size"),
    Rule("DataList", "DataCards"),
    Rule("hide_toolbar_top", "hide_header"),
    Rule("hide_toolbar_bottom", "hide_footer"),
    Rule('"hide_toolbars":true', '"hide_header":true,"hide_footer":true'),
    Rule('"hide_toolbars": true', '"hide_header":true,"hide_footer":true'),
    Rule('"icon_name"', '"icon"'),
    Rule('"page_id":', '"page_alias":'),
    Rule("InputGroup", "WidgetGroup"),
)

# Template tag openers and their escaped forms, applied in this order.
MARKUP_ESCAPES: tuple[Rule, ...] = (
    Rule("[[", "[ ["),
    Rule("[!", "[ !"),
    Rule("{{", "{ {"),
)


def escape_markup(text: Column, rules: Sequence[Rule] = MARKUP_ESCAPES) -> tuple[Column, Column]:
    """(escaped text, number of replacements) for a single pass of the escape rules.

    This is not a security filter: '[[[x' still contains '[[' afterwards.
    """
    out, count = text, F.lit(0).cast("long")
    for r in rules:
        count = count + count_occurrences(out, r.old)
        out = F.replace(out, F.lit(r.old), F.lit(r.new))
    return out, count


def route_content(content: Column) -> tuple[Column, Column]:
    """(kind, body) of a page body.

    Trimmed text starting with ``{`` is ``structured`` (JSON is not checked,
    so a truncated body still counts) and renders trimmed; NULL or blank text
    is ``empty`` with no body; anything else is ``plain`` and renders as stored.
    """
    trimmed = F.btrim(content, F.lit(WHITESPACE))
    kind = (F.when(content.isNull() | (trimmed == ""), F.lit("empty"))
            .when(trimmed.startswith("{"), F.lit("structured"))
            .otherwise(F.lit("plain")))
    body = (F.when(kind == "structured", trimmed)
            .when(kind == "plain", content))
    return kind, body
