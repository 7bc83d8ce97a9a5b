"""Catalog formulas over several aggregates, such as ``max(x) - min(x)``."""

from __future__ import annotations

import re
from collections.abc import Callable

#: Spark SQL's aggregate functions.
AGGREGATES = (
    "any any_value approx_count_distinct approx_percentile array_agg avg bit_and bit_or bit_xor bitmap_construct_agg "
    "bitmap_or_agg bool_and bool_or collect_list collect_set corr count count_if count_min_sketch covar_pop covar_samp "
    "every first first_value histogram_numeric hll_sketch_agg hll_union_agg kurtosis last last_value listagg max max_by "
    "mean median min min_by mode percentile percentile_approx percentile_cont percentile_disc regr_avgx regr_avgy "
    "regr_count regr_intercept regr_r2 regr_slope regr_sxx regr_sxy regr_syy skewness some std stddev stddev_pop "
    "stddev_samp string_agg sum try_avg try_sum var_pop var_samp variance"
).split()
_CALL = re.compile(rf"\b({'|'.join(AGGREGATES)})\s*\(", re.IGNORECASE)
_FILTER = re.compile(r"\s*filter\s*\(", re.IGNORECASE)
_BRACKET = re.compile(r"'(?:[^'\\]|\\.)*'|[()]")


def _closing(formula: str, at: int) -> int:
    """Position after the bracket that closes the one opened just before ``at``."""
    depth = 1
    for token in _BRACKET.finditer(formula, at):
        depth += {"(": 1, ")": -1}.get(token[0], 0)
        if not depth:
            return token.end()
    raise ValueError(f"formula {formula!r} has an open bracket")


def replace_aggregates(formula: str, replacement: Callable[[str, str], str]) -> str:
    """The formula with each aggregate call replaced.

    ``replacement`` gets the function's lower-case name and the rest of the call: its
    arguments in brackets and a FILTER clause, if any.  A formula without a known
    aggregate counts as one call with an empty name.
    """
    out, at = [], 0
    while found := _CALL.search(formula, at):
        end = _closing(formula, found.end())
        if more := _FILTER.match(formula, end):
            end = _closing(formula, more.end())
        out += [formula[at : found.start()], replacement(found[1].lower(), formula[found.end(1) : end])]
        at = end
    return "".join([*out, formula[at:]]) if out else replacement("", formula)
