"""Reference SQL for the jobs, used by the tests as an independent statement of each result.

Each ``sql/<job>.sql`` file holds DuckDB SQL over the raw tables, registered as
views under their raw names. The clean (silver) tables are spelled out once in
``sql/silver.sql`` as common table expressions and prefixed to every query, so
each statement is self-contained. The SQL is written the plain way (real
joins, real fan-out) so that it checks the Spark plans independently.
"""

from __future__ import annotations

from pathlib import Path

from feira.plans import zones

SQL_DIR = Path(__file__).with_name("sql")
PREFIX = "silver"


def oracle_sql(name: str) -> str:
    """The full statement for one job: silver CTEs, then the job's own SQL."""
    prefix = (SQL_DIR / f"{PREFIX}.sql").read_text().rstrip().rstrip(",")
    body = (SQL_DIR / f"{name}.sql").read_text().strip()
    sep = "\n" if body.startswith(",") else "\n"
    return f"{prefix}{sep}{body}"


def _row_counts(tables: list[str]) -> str:
    """One row for each table with its number of rows, from the tables' own statements."""

    def statement(name: str) -> str:
        segment = name.removeprefix("revenue_")
        if segment in ("delivered", "in_transit", "excluded"):
            return f"SELECT * FROM ({oracle_sql('revenue_lines')}) WHERE segment = '{segment}'"
        return oracle_sql(name)

    return "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, (SELECT count(*) FROM ({statement(t)})) AS row_count" for t in tables
    )


def oracle_queries() -> dict[str, str]:
    """Every job with reference SQL, by name."""
    marts = {"accounting": zones.ACCOUNTING, "logistics": zones.LOGISTICS, "marketing": zones.MARKETING}
    gold = {f"gold_{mart}": _row_counts(tables) for mart, tables in marts.items()}
    steps = {"bronze": oracle_sql("bronze_ingest"), "silver": oracle_sql("silver_build"), **gold}
    return {
        **{p.stem: oracle_sql(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if p.stem != PREFIX},
        **{f"{name}_build": sql for name, sql in gold.items()},
        "full_refresh": "\nUNION ALL\n".join(f"SELECT '{step}' AS zone, * FROM ({sql})" for step, sql in steps.items()),
    }
