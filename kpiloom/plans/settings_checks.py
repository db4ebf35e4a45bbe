"""Checks of what projects declare: models that can't be computed, and dimension values that are spelled in several ways.

Settings and KPI definitions are configuration, a few rows a project, and are read by Spark's driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from kpiloom.model import KPI_TYPES
from kpiloom.plans.configured import DEFINITION, GROUPED_TYPES, source_table
from kpiloom.sources.storage import new_run_dir
from kpiloom.sources.tables import read_table

Faults = set[tuple[str, str | None]]


def settings_faults(settings: Row, columns: set[str], has_kpis: bool) -> Faults:
    """What is wrong with a project's settings row, given its source's column names in lower case."""
    faults: Faults = set() if has_kpis else {("No KPIs", None)}
    faults |= {("Empty List", name) for name in ("dimensions", "measures") if not settings[name]}
    named = [settings["date_column"], settings["grain_column"], *(settings["dimensions"] or []), *(settings["measures"] or [])]
    return faults | {("Missing Column", name) for name in named if name.lower() not in columns}


def kpi_faults(kpis: dict[str, Row], settings: Row, columns: set[str]) -> dict[str, Faults]:
    """What is wrong with each KPI of a project; one that rests on a faulty KPI, or on itself by way of others, is faulty too."""
    measures = settings["measures"] or []
    faults: dict[str, Faults] = {name: set() for name in kpis}
    uses: dict[str, set[str]] = {name: set() for name in kpis}

    def use_column(kpi: str, column: str) -> None:
        if column.lower() not in columns:
            faults[kpi].add(("Missing Column", column))

    for name, kpi in kpis.items():
        if kpi["kpi_type"] not in KPI_TYPES:
            faults[name].add(("Unknown Type", kpi["kpi_type"]))
        elif kpi["kpi_type"] in GROUPED_TYPES:
            if kpi["column_name"] in measures:
                use_column(name, kpi["column_name"])
            else:
                faults[name].add(("Undeclared Column", kpi["column_name"]))
        elif kpi["kpi_type"] == "calculated":
            operands = [part.strip() for part in (kpi["formula"] or "").split("/")]
            if len(operands) != 2 or not all(operands):
                faults[name].add(("Bad Formula", kpi["formula"]))
                continue
            for operand in operands:
                if operand == settings["grain_column"] or operand in measures:
                    use_column(name, operand)
                elif operand in kpis and operand != name:
                    uses[name].add(operand)
                else:
                    faults[name].add(("Unknown Operand", operand))

    def behind(name: str) -> set[str]:
        """All KPIs that this one rests on."""
        found, ahead = set(), list(uses[name])
        while ahead:
            other = ahead.pop()
            if other not in found:
                found.add(other)
                ahead += uses[other]
        return found

    rests_on = {name: behind(name) for name in kpis}
    faulty = {name for name in kpis if faults[name] or name in rests_on[name]}
    for name in kpis:
        faults[name] |= {("Faulty Operand", other) for other in uses[name] if other in faulty or rests_on[other] & faulty}
    return faults


def model_faults(settings: DataFrame, kpis: DataFrame, schemas: dict[str, StructType]) -> DataFrame:
    """Every distinct fault of every project's settings and KPI definitions; ``schemas`` tells what columns the sources have."""
    projects = {row["project"]: row for row in settings.collect()}
    defined: dict[str, dict[str, Row]] = {}
    for row in kpis.select(*DEFINITION).collect():
        defined.setdefault(row["project"], {})[row["kpi"]] = row
    found = {(project, kpi, "No Settings", None) for project, own in defined.items() if project not in projects for kpi in own}
    for project, row in projects.items():
        columns, own = {name.lower() for name in schemas[row["source"]].names}, defined.get(project, {})
        found |= {(project, None, *fault) for fault in settings_faults(row, columns, bool(own))}
        found |= {(project, kpi, *fault) for kpi, faults in kpi_faults(own, row, columns).items() for fault in faults}
    return settings.sparkSession.createDataFrame(list(found), "project string, kpi string, fault string, subject string")


def project_model_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Why projects and KPIs can't be computed as declared, found from names and schemas alone: no data is read."""
    settings = read_table(spark, base_dir, "project_settings")
    kpis = read_table(spark, base_dir, "kpi_model").select(*DEFINITION).unionByName(read_table(spark, base_dir, "project_kpis").select(*DEFINITION))
    sources = [r[0] for r in settings.select("source").distinct().collect()]
    return model_faults(settings, kpis, {source: source_table(spark, base_dir, source).schema for source in sources})


def plain_spelling(text: Column) -> Column:
    """Lower case, no outer white space, and one space for each run of white space, Unicode's included."""
    return F.btrim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))


def spellings(rows: DataFrame, dimensions: list[str]) -> DataFrame:
    """``dimension, value, source_rows, preferred`` for every value that has another spelling in its column.

    Preferred is the spelling that most rows hold; of equally frequent ones, the first in code point order.
    """
    values = F.explode(F.array(*(F.struct(F.lit(name).alias("dimension"), F.col(name).alias("value")) for name in dimensions)))
    counted = rows.select(values.alias("of")).where("of.value is not null").groupBy("of.dimension", "of.value").agg(F.count("*").alias("source_rows"))
    same = Window.partitionBy("dimension", plain_spelling(F.col("value")))
    preferred = F.first("value").over(same.orderBy(F.desc("source_rows"), "value"))
    return counted.select("*", preferred.alias("preferred"), F.count("*").over(same).alias("ways")).where("ways > 1").drop("ways")


def dimension_spellings(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Dimension values that differ only in case or white space, with the spelling to unite them under, for each source of a project.

    Written as a mapping table under ``out_dir`` (default: a fresh folder of the shared work root).
    """
    declared: dict[str, set[str]] = {}
    for row in read_table(spark, base_dir, "project_settings").select("source", "dimensions").collect():
        declared.setdefault(row["source"], set()).update(name.lower() for name in row["dimensions"] or [])
    schema = "source string, dimension string, value string, source_rows long, preferred string"
    parts = [spark.createDataFrame([], schema)]
    for source, names in sorted(declared.items()):
        rows = source_table(spark, base_dir, source)
        texts = [f.name for f in rows.schema.fields if f.name.lower() in names and isinstance(f.dataType, StringType)]
        if texts:
            parts.append(spellings(rows, texts).select(F.lit(source).alias("source"), "dimension", "value", "source_rows", "preferred"))
    path = f"{out_dir or new_run_dir(spark, 'spellings')}/dimension_spellings"
    reduce(DataFrame.unionByName, parts).write.mode("overwrite").parquet(path)
    return spark.read.schema(schema).parquet(path)
