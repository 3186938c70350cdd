"""Limits of the two methods, compiled from the rule tables to CASE expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from attainment.rules import PRIMARY, SECONDARY, SECONDARY_WS, Rules


def individual_limit(season: Column, site_type: Column, orw: Column, rules: Rules) -> Column:
    """Individual-sample limit of a pairing, NULL when no rule matches."""
    expr = None

    def add(cond: Column, value: float) -> None:
        nonlocal expr
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))

    if rules.is_secondary_ws_limit is not None:
        add(season == SECONDARY_WS, rules.is_secondary_ws_limit)
    for rule in rules.is_limits:
        match = site_type.isin(*rule.site_types)
        if rule.orw is not None:
            match = match & orw.isin(*rule.orw)
        add(match & (season == PRIMARY), rule.primary)
        add(match & (season == SECONDARY), rule.secondary)
    return expr.otherwise(F.lit(None).cast("double"))


def geomean_limit(season: Column, rules: Rules) -> Column:
    """Geometric-mean limit of a season class, NULL when it gets no verdict."""
    expr = F.when(season == PRIMARY, F.lit(rules.gm_limit_primary))
    if rules.gm_limit_secondary is not None:
        expr = expr.when(season == SECONDARY, F.lit(rules.gm_limit_secondary))
    return expr.otherwise(F.lit(None).cast("double"))


def geomean_eligible(site_type: Column, orw: Column, rules: Rules) -> Column:
    """Lakes and outstanding-resource waters are judged by the geometric mean."""
    return F.coalesce(site_type.isin(*rules.gm_lake_types) | (orw == "Y"), F.lit(False))
