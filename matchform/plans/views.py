"""SQL over named match tables.

Registers the landed and derived tables as temporary views and runs
user-supplied SQL on them, with named parameters bound by Spark
(``:name`` markers) rather than pasted into the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchform.operators import form as frm
from matchform.operators import matches as mt
from matchform.sources.tables import read_match_results

# An example in the spirit of the original templated query: each match with
# its home team's form, for one team's matches.
DEFAULT_SQL = """
SELECT m.match_id, m.Date, m.HomeTeam, m.AwayTeam, f.team, f.last5goals, f.last5shots_on
FROM matches AS m
JOIN team_form AS f ON f.match_id = m.match_id AND f.side = 'home'
WHERE m.Date >= :from_date
"""


def register_match_views(spark: SparkSession, tables_dir: str, prefix: str = "") -> list[str]:
    """Register ``match_results``, ``current_results``, ``matches`` (valid
    current matches) and ``team_form`` as temporary views."""
    raw = read_match_results(spark, tables_dir)
    current = mt.current_results(raw)
    valid = mt.valid_matches(current)
    views = {"match_results": raw, "current_results": current, "matches": valid,
             "team_form": frm.team_form(frm.team_appearances(valid))}
    for name, df in views.items():
        df.createOrReplaceTempView(prefix + name)
    return [prefix + n for n in views]


def sql_over_views(spark: SparkSession, tables_dir: str, sql: str = DEFAULT_SQL,
                   args: dict | None = None) -> DataFrame:
    """Run ``sql`` against the registered match views."""
    register_match_views(spark, tables_dir)
    params = args if args is not None else ({"from_date": "2017-09-23"} if sql is DEFAULT_SQL else None)
    return spark.sql(sql, args=params) if params else spark.sql(sql)
