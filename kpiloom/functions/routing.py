"""Keyword routing of free-text questions to KPIs.

Rules are data: an ordered list per project. The question is lower-cased
(Unicode lower case, nothing else) and the first rule whose keywords match as
substrings wins. Every rule is a plain ``contains`` test, so routing a table of
questions is one projection evaluated inside Spark's generated code.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from kpiloom.model import RETAIL, TELECOM


@dataclass(frozen=True)
class RoutingRule:
    """``keywords`` match as substrings; ``kpis=None`` means every KPI of the project in model order.

    With ``require_all`` every keyword must occur; otherwise any one suffices.
    """

    keywords: tuple[str, ...]
    kpis: tuple[str, ...] | None
    require_all: bool = False


# Keyword rules of the shipped projects, tried in this order; the first match wins.
ROUTING_RULES: dict[str, list[RoutingRule]] = {
    RETAIL: [
        RoutingRule(("business performance",), None),
        RoutingRule(("profit margin",), ("profit_margin",)),
        RoutingRule(("shipping cost",), ("shipping_cost",)),
        RoutingRule(("sales",), ("sales",)),
        RoutingRule(("tables", "subcategory", "lose money", "loss", "profit"), ("profit",)),
    ],
    TELECOM: [
        RoutingRule(
            ("service assurance", "business performance", "summary", "management", "focus", "priority"),
            None,
        ),
        RoutingRule(("incident count", "total incident", "incidents"), ("incident_count",)),
        RoutingRule(
            (
                "sla",
                "breach",
                "vendor",
                "tejas",
                "zte",
                "nokia",
                "goa",
                "bihar",
                "uttarakhand",
                "optical network",
                "power & environment",
                "access equipment",
                "field engineer",
                "hire",
                "replace",
            ),
            ("sla_breach_rate",),
        ),
        RoutingRule(("resolution",), ("avg_resolution_time",)),
        RoutingRule(("dispatch",), ("dispatch_cost",)),
        RoutingRule(("customer", "impact"), ("customers_impacted",), require_all=True),
        RoutingRule(("cost per incident",), ("cost_per_incident",)),
        RoutingRule(("cost-to-serve", "cost to serve", "total cost"), ("total_cost",)),
    ],
}


def _matches(text: Column, rule: RoutingRule) -> Column:
    tests = [text.contains(k) for k in rule.keywords]
    out = tests[0]
    for t in tests[1:]:
        out = (out & t) if rule.require_all else (out | t)
    return out


def routed_kpis(question: Column, rules: list[RoutingRule], all_kpis: list[str]) -> Column:
    """``array<string>`` of the KPIs the first matching rule names; empty when none matches."""
    text = F.lower(question)
    empty = F.array().cast("array<string>")
    expr = None
    for rule in rules:
        names = list(rule.kpis) if rule.kpis is not None else list(all_kpis)
        target = F.array(*[F.lit(n) for n in names]).cast("array<string>")
        cond = _matches(text, rule)
        expr = F.when(cond, target) if expr is None else expr.when(cond, target)
    if expr is None:
        return empty
    return F.when(question.isNull(), empty).otherwise(expr.otherwise(empty))


def route_by_project(question: Column, project: Column, routes: dict[str, Column]) -> Column:
    """Pick the routing expression of the question's project; other or NULL projects get none."""
    empty = F.array().cast("array<string>")
    expr = None
    for name, route in routes.items():
        cond = project == F.lit(name)
        expr = F.when(cond, route) if expr is None else expr.when(cond, route)
    return empty if expr is None else F.coalesce(expr, empty)
