"""Snippets shared by the reference SQL texts (DuckDB dialect) of the reports.

The SQL texts state independently what each report returns; tests run them
with DuckDB over the same Parquet tables and compare with the Spark plans.
"""


def valid_date(c: str) -> str:
    """SQL: text is 'yyyy-MM-dd' naming a real day."""
    return (f"(regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')"
            f" and try_cast({c} as date) is not null)")


def amount(c: str) -> str:
    """SQL: money text rounded half away from zero to 2 places, null when not a number."""
    return f"round(try_cast({c} as decimal(38,18)), 2)"


def norm(c: str) -> str:
    return f"upper(trim({c}))"


def branch_or_unknown(c: str) -> str:
    return f"(case when {norm(c)} is null or {norm(c)} = '' then 'UNKNOWN' else {norm(c)} end)"
