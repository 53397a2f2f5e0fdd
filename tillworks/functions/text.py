"""Identifier and label normalisation. Expressions are SQL strings so they can also be used in catalog views."""

from __future__ import annotations

from collections.abc import Iterable


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def clean_id(col_name: str) -> str:
    """Trim an identifier and convert it to upper case."""
    return f"upper(trim({col_name}))"


def title_case(expr: str) -> str:
    """Capitalise every run of letters and digits, so that `in-STORE` becomes `In-Store`.

    Spark's `initcap` only treats spaces as word boundaries, so one is temporarily inserted after other separators.
    """
    return rf"replace(initcap(regexp_replace({expr}, r'[^\p{{L}}\p{{N}} ]', '$0| ')), '| ')"


def clean_label(col_name: str, common_values: Iterable[str] = ()) -> str:
    """Trim a label and convert it to title case.

    `common_values` must be trimmed, single-line strings. They are normalised into a lookup map during query
    planning, which reduces the per-row cost without changing the result.
    """
    cleaned_expr = title_case(f"trim({col_name})")
    if not common_values:
        return cleaned_expr
    values_literal = _sql_string_literal("\n".join(common_values))
    lookup_map = rf"map_from_arrays(split({values_literal}, '\n'), split({title_case(values_literal)}, '\n'))"
    return f"coalesce(try_element_at({lookup_map}, {col_name}), {cleaned_expr})"
