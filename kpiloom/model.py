"""The semantic model: projects, their KPIs, threshold rules and display formats.

A model is configuration, not data: a few dozen rows at most. It is read once on
the driver (with a hard size bound) and turned into Spark ``Column`` expressions,
so every KPI of a project is evaluated in a single aggregate pass over the data.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KPI_TYPES = ("count", "sum", "average", "rate", "calculated")
DISPLAY_FORMATS = ("integer", "percent", "minutes", "days", "currency")
LOWER_IS_BETTER = "lower_is_better"


TELECOM = "Telecom Service Assurance"
RETAIL = "Retail Sales Analytics"


class ModelError(ValueError):
    """The model is malformed (missing parts, unknown KPI type, bad formula)."""


@dataclass(frozen=True)
class Kpi:
    """One KPI of a project."""

    project: str
    name: str
    position: int
    kpi_type: str
    label: str | None = None
    column: str | None = None
    formula: str | None = None
    display_format: str | None = None
    direction: str | None = None
    good: float | None = None
    warning: float | None = None

    @property
    def graded(self) -> bool:
        """Whether a threshold rule is configured for this KPI."""
        return self.good is not None

    @property
    def operands(self) -> tuple[str, str]:
        """The two operand names of a calculated KPI's ``a / b`` formula."""
        if self.formula is None:
            raise ModelError(f"KPI '{self.name}' is calculated but has no formula")
        parts = [p.strip() for p in self.formula.split("/")]
        if len(parts) != 2 or not all(parts):
            raise ModelError(f"KPI '{self.name}': formula must be 'a / b', got '{self.formula}'")
        return parts[0], parts[1]


@dataclass(frozen=True)
class ProjectSettings:
    """What a project needs beyond its KPI rows: time axis, row grain and dimensions."""

    date_column: str
    grain: str
    dimensions: tuple[str, ...]
    version: str = "1.0"
    currency_symbol: str = "₹"
    #: Columns that formulas may sum; None allows all of the data.
    measures: tuple[str, ...] | None = None


# Settings of the two shipped projects: the time axis, the row grain and the
# grouping dimensions of each project's flat view.
DEFAULT_SETTINGS: dict[str, ProjectSettings] = {
    TELECOM: ProjectSettings(
        date_column="date",
        grain="incident_id",
        dimensions=(
            "state_ut",
            "city",
            "zone",
            "vendor",
            "technology",
            "severity",
            "fault_category",
            "resolution_type",
        ),
    ),
    RETAIL: ProjectSettings(
        date_column="order_date",
        grain="order_id",
        dimensions=(
            "market",
            "region",
            "country",
            "state",
            "segment",
            "category",
            "sub_category",
            "ship_mode",
            "order_priority",
        ),
    ),
}


@dataclass(frozen=True)
class Project:
    """A project: its KPIs in model order plus its settings."""

    name: str
    kpis: tuple[Kpi, ...]
    settings: ProjectSettings

    def kpi(self, name: str) -> Kpi | None:
        for k in self.kpis:
            if k.name == name:
                return k
        return None

    @property
    def kpi_names(self) -> list[str]:
        return [k.name for k in self.kpis]


@dataclass(frozen=True)
class KpiModel:
    """All projects of a model, keyed by project name."""

    projects: dict[str, Project] = field(default_factory=dict)

    def project(self, name: str) -> Project:
        try:
            return self.projects[name]
        except KeyError:
            raise ModelError(f"Unknown project: '{name}'") from None

    @staticmethod
    def from_rows(
        rows: list[dict], settings: dict[str, ProjectSettings] | None = None
    ) -> KpiModel:
        """Build and check a model from plain dictionaries (any config format can feed this)."""
        settings = dict(DEFAULT_SETTINGS if settings is None else settings)
        by_project: dict[str, dict[str, Kpi]] = {}
        for r in rows:
            kpi = Kpi(
                project=r["project"],
                name=r["kpi"],
                position=int(r["position"]),
                kpi_type=r["kpi_type"],
                label=r.get("label") or r["kpi"],
                column=r.get("column_name"),
                formula=r.get("formula"),
                display_format=r.get("display_format"),
                direction=r.get("direction"),
                good=_float_or_none(r.get("good")),
                warning=_float_or_none(r.get("warning")),
            )
            _check_kpi(kpi)
            # Rows equal in (project, kpi) are copies; keep one.
            by_project.setdefault(kpi.project, {})[kpi.name] = kpi
        projects = {}
        for name, kpis in by_project.items():
            ordered = tuple(sorted(kpis.values(), key=lambda k: (k.position, k.name)))
            proj_settings = settings.get(name) or ProjectSettings(
                date_column="date", grain="id", dimensions=()
            )
            projects[name] = Project(name=name, kpis=ordered, settings=proj_settings)
        for p in projects.values():
            for k in p.kpis:
                if k.kpi_type == "calculated":
                    _ = k.operands  # raises ModelError when the formula is malformed
        return KpiModel(projects)

    @staticmethod
    def from_dataframe(
        df: DataFrame, settings: dict[str, ProjectSettings] | None = None, projects: tuple[str, ...] | None = None
    ) -> KpiModel:
        """Read the KPIs of ``projects`` (default: all) from a model table; only their rows leave the scan."""
        if projects is not None:
            df = df.where(F.col("project").isin(*projects))
        return KpiModel.from_rows([r.asDict() for r in df.collect()], settings)


def _float_or_none(v) -> float | None:
    if v is None:
        return None
    f = float(v)
    return None if f != f else f


def _check_kpi(k: Kpi) -> None:
    if not k.project or not k.name:
        raise ModelError("every KPI needs a project and a name")
    if k.kpi_type not in KPI_TYPES:
        raise ModelError(f"KPI '{k.name}': unknown type '{k.kpi_type}'")
    if k.kpi_type in ("sum", "average", "rate") and not k.column:
        raise ModelError(f"KPI '{k.name}': type '{k.kpi_type}' needs a column")
    if k.display_format is not None and k.display_format not in DISPLAY_FORMATS:
        raise ModelError(f"KPI '{k.name}': unknown display format '{k.display_format}'")
