"""Business wording of the shipped KPIs: what each KPI means and how to read its value.

``{value}`` in an interpretation is replaced by the KPI's display text. KPIs that are
not listed get a generic sentence, so a model can add KPIs without adding wording.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Wording:
    meaning: str
    interpretation: str


WORDING: dict[str, Wording] = {
    "incident_count": Wording(
        "Volume of network incidents recorded in the reporting period.",
        "Incident volume sets the workload of the operations teams; read it with the breach rate.",
    ),
    "sla_breach_rate": Wording(
        "Share of incidents resolved later than their service level target.",
        "{value} of incidents missed their resolution target; the graded status shows whether this is acceptable.",
    ),
    "avg_resolution_time": Wording(
        "Mean time from an incident's start to its resolution.",
        "Resolution time reflects field capacity and fault mix; compare it with the severity baseline.",
    ),
    "total_cost": Wording(
        "Full cost to serve incidents: operations, dispatch and customer impact.",
        "Total cost is the financial footprint of network faults in the period.",
    ),
    "dispatch_cost": Wording(
        "Cost of sending field teams to incident sites.",
        "Field dispatch cost {value}; repeat visits to the same sites raise it.",
    ),
    "customers_impacted": Wording(
        "Number of customers affected by incidents.",
        "{value} customers were affected by service incidents in the period.",
    ),
    "cost_per_incident": Wording(
        "Average cost to serve one incident.",
        "Cost per incident shows how expensive a typical fault is to resolve.",
    ),
    "sales": Wording(
        "Revenue from order lines after discount.",
        "Sales measure demand captured; the rankings show where it comes from.",
    ),
    "profit": Wording(
        "Profit from order lines after cost and discount.",
        "Profit shows what sales earn; loss-making subcategories pull it down.",
    ),
    "profit_margin": Wording(
        "Profit as a share of sales.",
        "Margin shows how much of each sale is kept as profit.",
    ),
    "average_order_value": Wording(
        "Sales per order line.",
        "Average order value tracks basket size over time.",
    ),
    "orders": Wording(
        "Number of order lines sold.",
        "Order volume measures activity independent of price.",
    ),
    "quantity": Wording(
        "Units sold across all order lines.",
        "Units sold measure physical volume moved.",
    ),
    "avg_shipping_days": Wording(
        "Mean days between order and shipment.",
        "Shipping time reflects fulfilment speed as customers feel it.",
    ),
    "shipping_cost": Wording(
        "Total cost of shipping orders.",
        "Shipping cost is the logistics bill; ship mode drives most of it.",
    ),
}

GENERIC = Wording("A KPI of the model.", "Read this KPI against its history.")


def wording_columns(metric: Column, display_value: Column) -> tuple[Column, Column]:
    """``business_meaning`` and ``interpretation`` columns for a ``metric`` column."""
    meaning = F.lit(GENERIC.meaning)
    interpretation = _fill(GENERIC.interpretation, display_value)
    for name, w in WORDING.items():
        meaning = F.when(metric == name, F.lit(w.meaning)).otherwise(meaning)
        interpretation = F.when(metric == name, _fill(w.interpretation, display_value)).otherwise(interpretation)
    return meaning, interpretation


def _fill(template: str, value: Column) -> Column:
    if "{value}" not in template:
        return F.lit(template)
    head, tail = template.split("{value}", 1)
    return F.concat(F.lit(head), F.coalesce(value, F.lit("n/a")), F.lit(tail))
