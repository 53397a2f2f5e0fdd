"""URL filtering using explicit rules and a tree of path templates learned per host.

The tree is built one level at a time from counts of distinct path shapes, so even a skewed host with a third of all
pages is never collected in one place. At each node, rare segments collapse into a wildcard, as do branches with
statistically similar labels. A template is rejected if its smoothed fraction of blocked labels is high enough.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    sqrt,
    struct,
    try_divide,
    when,
)

from tillworks.llm.columns import column, text_or_empty
from tillworks.llm.exact_dedup import ascii_lower
from tillworks.operators.skew import skew_safe_join
from tillworks.session import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

# Inherently variable parts of a path segment: long hexadecimal keys, UUIDs and numbers.
_VARIABLE_TOKEN_PATTERN = r"\b[0-9a-fA-F-]{16,}\b|[0-9]+"

_COUNT_COLUMNS = ("urls", "labelled", "blocked")


class UrlRule(NamedTuple):
    """An allow or block rule for paths that start with `path`, on the lowercase `host` and all its subdomains."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Parameters for learning path templates.

    A segment needs `min_support` URLs to stay literal. Labelled siblings are merged unless their fraction of blocked
    labels is more than `significance` standard errors from their parent's. A template's purity includes
    `smoothing` pseudo-counts at the rate `prior`. Segments deeper than `max_depth` collapse into the wildcard `**`.
    """

    min_support: int = 5
    significance: float = 2.0
    prior: float = 0.1
    smoothing: float = 2.0
    reject_purity: float = 0.8
    max_depth: int = 8


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    host, path = col("host"), col("path")
    matches = (
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
        )
    )
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))


def _sum_count_columns(prefix: str) -> list[Column]:
    return [F.sum(name).alias(prefix + name) for name in _COUNT_COLUMNS]


def _extend_templates(
    shapes: DataFrame, depth: int, config: TemplateTreeConfig
) -> DataFrame:
    """Extend the `template` of each shape with its segment at `depth`, or with a wildcard."""
    shapes = shapes.withColumn("segment", col("segments")[depth])
    node_keys = ["host", "template"]
    branches = (
        shapes.groupBy(*node_keys, "segment")
        .agg(*_sum_count_columns(""))
        .filter(col("urls") >= config.min_support)
    )
    branches = branches.join(
        shapes.groupBy(*node_keys).agg(*_sum_count_columns("node_")).hint("rebalance"),
        node_keys,
    )

    rate = try_divide("node_blocked", "node_labelled")
    expected = col("labelled") * rate
    has_labelled_siblings = col("labelled").between(1, col("node_labelled") - 1)
    matches_parent_rate = F.abs(
        col("blocked") - expected
    ) <= config.significance * sqrt(expected * (1 - rate))
    literals = branches.filter(~(has_labelled_siblings & matches_parent_rate))
    literals = literals.select(*node_keys, "segment", col("segment").alias("literal"))

    new_template = concat("template", lit("/"), coalesce("literal", lit("*")))
    extended = shapes.join(literals, [*node_keys, "segment"], "left").withColumn(
        "template", new_template
    )
    return extended.drop("segment", "literal")


def _learn_templates(urls: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Return the `template` and its `purity` for each distinct (`host`, `shape`) in `urls`."""
    counts = (
        count("*").alias("urls"),
        count("label").alias("labelled"),
        count_if("label").alias("blocked"),
    )
    segments = array_remove(split("shape", "/"), "")
    shapes = (
        urls.groupBy("host", "shape")
        .agg(*counts)
        .withColumns({"segments": segments, "template": lit("")})
    )
    shapes, finished = materialize(shapes), []
    max_segments = shapes.agg(F.max(size("segments"))).first()[0] or 0
    for depth in range(min(max_segments, config.max_depth)):
        finished.append(shapes.filter(size("segments") == depth))
        shapes = materialize(
            _extend_templates(shapes.filter(size("segments") > depth), depth, config)
        )
    suffix = (
        when(size("segments") > config.max_depth, "/**")
        .when(size("segments") == 0, "/")
        .otherwise("")
    )
    shapes = reduce(DataFrame.unionByName, finished, shapes).withColumn(
        "template", concat("template", suffix)
    )

    purity = (F.sum("blocked") + config.smoothing * config.prior) / (
        F.sum("labelled") + config.smoothing
    )
    purities = shapes.groupBy("host", "template").agg(purity.alias("purity"))
    return skew_safe_join(
        shapes.select("host", "shape", "template"), purities, ["host", "template"]
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    config: TemplateTreeConfig = TemplateTreeConfig(),
    id_col: str = "page_id",
    url_col: str = "url",
    blocked_col: str | None = None,
) -> DataFrame:
    """Return each row's id, `host`, `path`, matching `rule`, `verdict`, `template` and template `purity`.

    The longest matching rule takes precedence, with ties going to a block rule. If none matches, the template decides.
    Training labels come from the boolean `blocked_col` where it is given and not null, otherwise from rule verdicts.

    A URL that is null or lacks `://` has an empty host and path. A template without labels has the prior as its
    purity. Duplicate rows and null ids are classified normally. Empty input gives empty output, and other columns
    are ignored.
    """
    urls = pages.select(
        column(id_col).alias("id"),
        ascii_lower(
            regexp_extract(text_or_empty(url_col), _HOST_AND_PATH_PATTERN, 1)
        ).alias("host"),
        regexp_extract(text_or_empty(url_col), _HOST_AND_PATH_PATTERN, 2).alias("path"),
        (column(blocked_col) if blocked_col else lit(None))
        .cast("boolean")
        .alias("label"),
    )
    urls = urls.withColumns(
        {
            "rule": _match_longest_rule(rules),
            "shape": regexp_replace("path", _VARIABLE_TOKEN_PATTERN, "#"),
        }
    )
    urls = urls.withColumn("label", coalesce("label", col("rule.verdict") == BLOCK))
    template_verdict = when(col("purity") >= config.reject_purity, BLOCK).otherwise(
        ALLOW
    )
    return skew_safe_join(
        urls, _learn_templates(urls, config), ["host", "shape"]
    ).select(
        col("id").alias(id_col),
        "host",
        "path",
        col("rule.name").alias("rule"),
        coalesce("rule.verdict", template_verdict).alias("verdict"),
        "template",
        "purity",
    )
