"""KPI evaluation as decomposable aggregates.

Every KPI type of the model reduces to a handful of *partials* that can be summed:

* ``count``: number of rows;
* ``sum c``: sum of non-NULL ``c`` (NULL when there is none);
* ``average c`` / ``rate c``: sum and count of non-NULL ``c``;
* ``calculated a / b``: each operand is another KPI of the project, the row grain
  (a non-distinct count, as the reports define "orders"), or a column (its sum).

Partials are computed once per group in a single aggregate, and finals are plain
expressions over them. Because partials add up, the same definitions serve the
overall value, per-segment values, weekly series and period comparisons: a big
table is pre-aggregated once (e.g. per day) and the coarser answers are derived
from the small partial table. Decimal money is summed exactly and only the final
figure becomes a double.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, IntegerType, LongType, ShortType, StructType

from kpiloom.model import Kpi, ModelError, Project

_INTEGRAL = (ByteType, ShortType, IntegerType, LongType)

ROWS = "__rows"


def _sum_name(column: str) -> str:
    return f"__sum__{column}"


def _cnt_name(column: str) -> str:
    return f"__cnt__{column}"


@dataclass
class KpiPlan:
    """Partial aggregates and final expressions for a set of KPIs over one schema."""

    project: Project
    kpis: list[Kpi]
    partials: dict[str, Column] = field(default_factory=dict)
    counting: set[str] = field(default_factory=set)
    finals: dict[str, Column] = field(default_factory=dict)
    errors: dict[str, str] = field(default_factory=dict)

    def partial_aggregates(self) -> list[Column]:
        """Aggregate expressions producing every partial column."""
        return [expr.alias(name) for name, expr in self.partials.items()]

    def merged_aggregates(self) -> list[Column]:
        """Aggregates that add partial columns up again (for partials grouped more coarsely).

        Counts add up to 0 over no rows; sums stay NULL, as a sum over no value is.
        """
        out = []
        for name in self.partials:
            agg = F.sum(F.col(name))
            if name in self.counting:
                agg = F.coalesce(agg, F.lit(0).cast("bigint"))
            out.append(agg.alias(name))
        return out

    def final_columns(self) -> list[Column]:
        """One column per KPI, named after it, over the partial columns."""
        return [self.finals[k.name].alias(k.name) for k in self.kpis]


def _column_types(schema: StructType) -> dict[str, object]:
    return {f.name.lower(): f.dataType for f in schema.fields}


def plan_kpis(project: Project, schema: StructType, kpis: list[str] | None = None) -> KpiPlan:
    """Plan the partials and finals of ``kpis`` (default: all, in model order) over ``schema``.

    A KPI whose column is missing from the schema, whose name is unknown, or whose
    formula refers to itself gets an error message instead of an expression, so
    one bad KPI never fails the whole aggregate.
    """
    types = _column_types(schema)
    wanted = project.kpis if kpis is None else [k for k in project.kpis if k.name in set(kpis)]
    plan = KpiPlan(project=project, kpis=list(wanted))

    def need_rows() -> str:
        plan.partials.setdefault(ROWS, F.count(F.lit(1)))
        plan.counting.add(ROWS)
        return ROWS

    def need_sum(column: str) -> str:
        name = _sum_name(column)
        plan.partials.setdefault(name, F.sum(F.col(column)))
        return name

    def need_cnt(column: str) -> str:
        name = _cnt_name(column)
        plan.partials.setdefault(name, F.count(F.col(column)))
        plan.counting.add(name)
        return name

    def resolve(k: Kpi, stack: tuple[str, ...]) -> tuple[Column, bool]:
        """Final expression of ``k`` and whether it is integral."""
        if k.name in stack:
            raise ModelError(f"KPI '{k.name}' refers to itself")
        if k.kpi_type == "count":
            return F.col(need_rows()), True
        if k.kpi_type in ("sum", "average", "rate"):
            column = k.column.lower()
            if column not in types:
                raise ModelError(f"column '{k.column}' is not in the data")
            if k.kpi_type == "sum":
                integral = isinstance(types[column], _INTEGRAL)
                s = F.col(need_sum(column))
                return (s.cast("bigint") if integral else s.cast("double")), integral
            s = F.col(need_sum(column)).cast("double")
            n = F.col(need_cnt(column)).cast("double")
            return F.try_divide(s, n), False
        a, b = k.operands
        return F.try_divide(operand(a, stack + (k.name,)), operand(b, stack + (k.name,))), False

    def operand(name: str, stack: tuple[str, ...]) -> Column:
        if name == project.settings.grain:
            return F.col(need_cnt(name.lower())).cast("double")
        measures = project.settings.measures
        other = None if measures and name in measures else project.kpi(name)
        if other is not None:
            return resolve(other, stack)[0].cast("double")
        column = name.lower()
        if column not in types or (measures is not None and name not in measures):
            raise ModelError(f"operand '{name}' is neither a KPI nor a column")
        return F.col(need_sum(column)).cast("double")

    for k in plan.kpis:
        try:
            expr, _ = resolve(k, ())
            plan.finals[k.name] = expr
        except ModelError as e:
            plan.errors[k.name] = str(e)
            plan.finals[k.name] = F.lit(None).cast("double")
    return plan


def kpi_table(df: DataFrame, project: Project, by: list[str] | tuple[str, ...] = (), kpis: list[str] | None = None) -> DataFrame:
    """Wide KPI table: the ``by`` columns plus one column per KPI, one row per group.

    One aggregate pass: partial aggregation runs map-side, so only one partial row
    per group and task is shuffled, however skewed the groups are.
    """
    plan = plan_kpis(project, df.schema, kpis)
    by = list(by)
    grouped = df.groupBy(*by) if by else df.groupBy()
    return grouped.agg(*plan.partial_aggregates()).select(*by, *plan.final_columns())


def kpi_rows(wide: DataFrame, project: Project, by: list[str] | tuple[str, ...] = (), kpis: list[str] | None = None) -> DataFrame:
    """Long form of a wide KPI table: ``by`` columns, ``position``, ``metric``, ``value`` (double)."""
    chosen = project.kpis if kpis is None else [k for k in project.kpis if k.name in set(kpis)]
    entries = [
        F.struct(
            F.lit(k.position).alias("position"),
            F.lit(k.name).alias("metric"),
            F.col(k.name).cast("double").alias("value"),
        )
        for k in chosen
    ]
    return wide.select(*by, F.inline(F.array(*entries)))


def kpi_values(df: DataFrame, project: Project, by: list[str] | tuple[str, ...] = (), kpis: list[str] | None = None) -> DataFrame:
    """KPI values in long form, one row per KPI (and group), in model order."""
    return kpi_rows(kpi_table(df, project, by, kpis), project, by, kpis)


def kpi_errors(project: Project, schema: StructType) -> dict[str, str]:
    """KPIs of ``project`` that cannot be computed over ``schema``, with the reason."""
    return dict(plan_kpis(project, schema).errors)


def check_kpis(project: Project, schema: StructType) -> None:
    """Strict check before any job runs: raise ``ModelError`` naming every KPI that
    refers to a column the data does not have (or to itself)."""
    errors = kpi_errors(project, schema)
    if errors:
        detail = "; ".join(f"{name}: {reason}" for name, reason in sorted(errors.items()))
        raise ModelError(f"project '{project.name}' has KPIs that cannot be computed: {detail}")
