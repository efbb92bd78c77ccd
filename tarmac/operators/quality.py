"""Rule-based quality checks with a quarantine.

A rule is a name and a boolean column that is true when a line passes. Each
line gets the list of rules it fails. One partitioned write stores passing
lines under ``status=clean`` and failing lines, with their failed rule
names, under ``status=quarantine``; the per-rule failure counts are
collected with ``observe`` during that same write, so the input is scanned
once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

ALL_RULES = "all"
REPORT_SCHEMA = "rule string, lines_checked bigint, lines_failed bigint, fail_share double"


def failed_rules(rules: dict[str, Column]) -> Column:
    """The names of the rules a line fails; a rule whose test is NULL counts as passed."""
    names = [F.when(~F.coalesce(ok, F.lit(True)), F.lit(name)) for name, ok in rules.items()]
    return F.filter(F.array(*names), lambda x: x.isNotNull())


def check(spark: SparkSession, df: DataFrame, rules: dict[str, Column], path: str) -> DataFrame:
    """Write clean and quarantined lines under ``path`` and return the failure report.

    The report has one row per rule plus ``all`` (a line failing any rule):
    lines checked, lines failed and the failing share.
    """
    flagged = df.withColumn("failed_rules", failed_rules(rules))
    obs = Observation("quality")
    metrics = [F.count(F.lit(1)).alias("_checked"),
               F.count_if(F.size("failed_rules") > 0).alias(ALL_RULES)]
    metrics += [F.count_if(F.array_contains("failed_rules", name)).alias(name) for name in rules]
    flagged = flagged.observe(obs, *metrics)
    status = F.when(F.size("failed_rules") > 0, F.lit("quarantine")).otherwise(F.lit("clean"))
    flagged.withColumn("status", status).write.partitionBy("status").parquet(path)
    m = obs.get
    checked = int(m.get("_checked", 0))
    rows = [(name, checked, int(m.get(name, 0)), (int(m.get(name, 0)) / checked) if checked else None)
            for name in [*rules, ALL_RULES]]
    return spark.createDataFrame(rows, REPORT_SCHEMA)
