"""What the claims reports return, as DuckDB statements."""


def _number(column: str) -> str:
    return f"CASE WHEN NOT isnan({column}) THEN {column} END"


CLAIM_LINE_ITEM_AUDIT = f"""
WITH visits AS (
    SELECT DISTINCT id, {_number("base_encounter_cost")} AS base, {_number("total_claim_cost")} AS total FROM encounters),
items AS (SELECT encounter, count(*) AS n, sum({_number("base_cost")}) AS cost FROM procedures GROUP BY encounter)
SELECT id, base, coalesce(n, 0), coalesce(cost, 0), total, round(total - base - coalesce(cost, 0), 2)
FROM visits LEFT JOIN items ON encounter = id
"""

PAYER_COVERAGE_RATIO_BY_CLASS = """
WITH totals AS (
    SELECT payer, encounterclass, count(*) AS n, sum(payer_coverage) AS covered, sum(total_claim_cost) AS claimed
    FROM encounters WHERE NOT isnan(payer_coverage) AND NOT isnan(total_claim_cost) GROUP BY ALL)
SELECT payer, name, encounterclass, n, covered, claimed, covered / nullif(claimed, 0)
FROM totals LEFT JOIN payers ON payers.id = payer
"""
