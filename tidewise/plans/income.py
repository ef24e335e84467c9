"""Monthly project income ledger: pivots, unpivots, packed text, the report grid and sorting."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tidewise.functions.table_functions import GrowthRuns, call_on_table
from tidewise.operators.joins import grid
from tidewise.operators.reshape import pack_pairs, pivot_discovered, pivot_listed, unpack_pairs, unpivot_where
from tidewise.sinks.files import write_partitions
from tidewise.sources.tables import read_table

# The projects reported as columns, compared exactly as written.
LISTED_PROJECTS = ["p01", "p02", "p03", "p04", "p05", "p06", "p07", "p08", "p09", "p10"]
LEDGER_VIEW = "project_income"

# Per listed project, the largest value contributed by a month's rows: the
# project's own rows contribute their income, every other row contributes 0.
PIVOT_CASE_MAX_SQL = (
    "SELECT month, "
    + ", ".join(f"MAX(CASE WHEN project = '{p}' THEN income ELSE 0 END) AS {p}" for p in LISTED_PROJECTS)
    + " FROM {view} GROUP BY month"
)


def read_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "project_income", ["entry_id", "month", "project", "income"])


def wide_income(ledger: DataFrame) -> DataFrame:
    """One row per month (null month included), one bigint column per listed project, 0 when absent."""
    return pivot_listed(
        ledger.select("month", "project", F.col("income").cast("bigint").alias("income")),
        ["month"],
        "project",
        LISTED_PROJECTS,
        "income",
        "sum",
        0,
    )


def income_pivot_listed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wide_income(read_ledger(spark, tables_dir))


def income_pivot_discovered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly income per project over every project value found in the ledger; gaps become -1.

    Unlike the listed pivot, one extra job collects the distinct project
    values first; they become the columns (sorted, compared exactly).
    """
    ledger = read_ledger(spark, tables_dir).select("month", "project", F.col("income").cast("bigint").alias("income"))
    return pivot_discovered(ledger, ["month"], "project", "income", "sum", -1)


def pivot_case_max(ledger: DataFrame, view: str = LEDGER_VIEW) -> DataFrame:
    """The ledger registered as view ``view`` and pivoted by SQL text with ``max(case ...)``."""
    ledger.createOrReplaceTempView(view)
    return ledger.sparkSession.sql(PIVOT_CASE_MAX_SQL.format(view=view))


def income_pivot_case_max(
    spark: SparkSession, tables_dir: str, writer: Callable[[Iterable[Row]], None] | None = None
) -> DataFrame:
    """SQL pivot of the ledger; when ``writer`` is given, each result partition is handed to it."""
    df = pivot_case_max(read_ledger(spark, tables_dir))
    if writer is not None:
        write_partitions(df, writer)
    return df


def unpivot_positive(wide: DataFrame) -> DataFrame:
    """Month, project and income rows of the positive cells, ordered by month, income desc, project."""
    long = unpivot_where(wide, ["month"], LISTED_PROJECTS, "project", "income", F.col("income") > 0)
    return long.orderBy(F.col("month").asc_nulls_first(), F.col("income").desc(), F.col("project").asc())


def unpivot_packed(wide: DataFrame) -> DataFrame:
    """Wide rows packed as ``p01:v,...`` text, exploded back into positive project/income rows."""
    packed = wide.select("month", pack_pairs(LISTED_PROJECTS).alias("packed"))
    rows = unpack_pairs(packed, ["month"], "packed", "project", "income", "bigint")
    return rows.where(F.col("income") > 0).select("month", "project", "income", "packed")


def month_project_grid(ledger: DataFrame) -> DataFrame:
    """Every distinct month with every distinct project: the grid a report fills in."""
    months = ledger.select("month").where(F.col("month").isNotNull()).distinct()
    projects = ledger.select("project").distinct()
    return grid(months, projects)


def income_month_project_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return month_project_grid(read_ledger(spark, tables_dir))


def income_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ledger lines by month (nulls first), income descending (nulls last), then entry id."""
    return read_ledger(spark, tables_dir).orderBy(
        F.col("month").asc_nulls_first(), F.col("income").desc_nulls_last(), F.col("entry_id").asc()
    )


def income_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Income of every month and project, 0 where the ledger has none, and each project's running total."""
    ledger = read_ledger(spark, tables_dir)
    cells = ledger.where(F.col("month").isNotNull()).groupBy("month", "project").agg(F.sum("income").alias("income"))
    filled = month_project_grid(ledger).join(cells, ["month", "project"], "left")
    filled = filled.select("month", "project", F.coalesce("income", F.lit(0).cast("bigint")).alias("income"))
    # One row per month and project: a project's scan is as long as the number of months.
    so_far = Window.partitionBy("project").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return filled.withColumn("running_income", F.sum("income").over(so_far))


def project_growth_runs(spark: SparkSession, tables_dir: str, function: type = GrowthRuns) -> DataFrame:
    """Each project's runs of rising monthly income, found by a table function that SQL text calls on the monthly totals."""
    ledger = read_table(spark, tables_dir, "project_income", ["month", "project", "income"]).where("month IS NOT NULL")
    totals = ledger.groupBy("project", "month").agg(F.coalesce(F.sum("income"), F.lit(0)).cast("bigint").alias("total"))
    return call_on_table(totals, function, "growth_runs")
