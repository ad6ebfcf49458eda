"""DuckDB SQL of the load step: how many rows of each table are loaded or set aside."""

from storepulse.plans.common_sql import bill_date, code_of


def _split(table: str, usable: str, reason: str) -> str:
    return f"""SELECT '{table}' AS source, 'loaded' AS outcome, count(*) FILTER (WHERE {usable}) AS rows FROM {table}
UNION ALL SELECT '{table}', '{reason}', count(*) FROM {table} WHERE NOT ({usable}) HAVING count(*) > 0"""


def _distinct(table: str) -> str:
    distinct = f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {table}))"
    return f"""SELECT '{table}', 'loaded', {distinct}
UNION ALL SELECT '{table}', 'repeated_row', count(*) - {distinct} FROM {table} HAVING count(*) > {distinct}"""


WAREHOUSE_INTAKE_SQL = "\nUNION ALL ".join([
    _split("sales_details", "alternatestorecode IS NOT NULL", "missing_store"),
    _split("offer_otc_sale", f"{bill_date('billdate')} IS NOT NULL", "unreadable_date"),
    _split("employeedata", f"{code_of('empcode')} IS NOT NULL", "unusable_code"),
    *[_distinct(t) for t in ("target_till_dec", "offer_otc_target", "fofo_targets")],
    *[f"SELECT '{t}', 'loaded', count(*) FROM {t}" for t in ("store_master", "product_master")],
])
