"""DuckDB statements that state what the hospital reports return, used by the
tests as an independent check. Tables are views named after the tables."""


def _ts(c: str) -> str:
    """A strictly parsed UTC time (seconds optional), NULL otherwise."""
    return (
        f"(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}})?Z') "
        f"THEN try_strptime({c}, ['%Y-%m-%dT%H:%M:%SZ', '%Y-%m-%dT%H:%MZ']) END)"
    )


def _secs(c: str) -> str:
    return f"CAST(epoch({_ts(c)}) AS BIGINT)"


def _nn(c: str) -> str:
    """NaN as NULL."""
    return f"(CASE WHEN isnan({c}) THEN NULL ELSE {c} END)"


ENCOUNTER_CLASS_SUMMARY = f"""
SELECT encounterclass, count(*) AS count, avg({_nn('total_claim_cost')}) AS avg_cost
FROM encounters WHERE encounterclass IS NOT NULL GROUP BY encounterclass
ORDER BY count DESC, encounterclass
"""

LONGEST_PROCEDURES = f"""
SELECT p.patient AS patient_id, pa.first || ' ' || pa.last AS patient_name, p.encounter AS encounter_id,
       p.start_time, p.stop_time, {_secs('p.stop_time')} - {_secs('p.start_time')} AS duration_sec
FROM procedures p LEFT JOIN patients pa ON p.patient = pa.id
WHERE p.start_time IS NOT NULL AND p.stop_time IS NOT NULL
ORDER BY duration_sec DESC NULLS LAST, patient_id ASC NULLS LAST, encounter_id ASC NULLS LAST,
         p.start_time ASC NULLS LAST, p.stop_time ASC NULLS LAST, patient_name ASC NULLS LAST
LIMIT 5
"""

LONGEST_PROCEDURES_GUARDED = f"""
WITH p AS (
  SELECT patient, encounter, replace(replace(start_time, 'T', ' '), 'Z', '') AS start_time,
         replace(replace(stop_time, 'T', ' '), 'Z', '') AS stop_time,
         {_secs('stop_time')} - {_secs('start_time')} AS duration_sec
  FROM procedures WHERE regexp_matches(start_time, '^[0-9]{{4}}-')
), pa AS (SELECT * FROM patients WHERE regexp_matches(id, '^[0-9a-f]'))
SELECT p.patient AS patient_id, pa.first, pa.last, p.encounter AS encounter_id, p.start_time, p.stop_time, p.duration_sec
FROM p LEFT JOIN pa ON p.patient = pa.id
WHERE p.duration_sec IS NOT NULL
ORDER BY duration_sec DESC, patient_id ASC NULLS LAST, encounter_id ASC NULLS LAST, start_time ASC NULLS LAST,
         stop_time ASC NULLS LAST, first ASC NULLS LAST, last ASC NULLS LAST
LIMIT 5
"""

COSTLIEST_PROCEDURES = f"""
SELECT p.patient AS patient_id, pa.first || ' ' || pa.last AS patient_name, p.encounter AS encounter_id,
       py.name AS payer_name, {_nn('p.base_cost')} AS procedure_cost
FROM procedures p JOIN encounters e ON p.encounter = e.id
LEFT JOIN payers py ON e.payer = py.id
LEFT JOIN patients pa ON p.patient = pa.id
ORDER BY procedure_cost DESC NULLS LAST, patient_id ASC NULLS LAST, encounter_id ASC NULLS LAST,
         payer_name ASC NULLS LAST, patient_name ASC NULLS LAST
LIMIT 5
"""

COSTLIEST_PROCEDURES_GUARDED = f"""
WITH p AS (SELECT * FROM procedures WHERE regexp_matches(start_time, '^[0-9]{{4}}-')),
     e AS (SELECT * FROM encounters WHERE regexp_matches(id, '^[0-9a-f]')),
     py AS (SELECT * FROM payers WHERE regexp_matches(id, '^[0-9a-f]')),
     pa AS (SELECT * FROM patients WHERE regexp_matches(id, '^[0-9a-f]'))
SELECT {_nn('p.base_cost')} AS procedure_cost, p.patient AS patient_id, pa.first, pa.last, py.name AS payer_name,
       p.encounter AS encounter_id
FROM p JOIN e ON p.encounter = e.id LEFT JOIN py ON e.payer = py.id LEFT JOIN pa ON p.patient = pa.id
ORDER BY procedure_cost DESC NULLS LAST, patient_id ASC NULLS LAST, encounter_id ASC NULLS LAST,
         payer_name ASC NULLS LAST, first ASC NULLS LAST, last ASC NULLS LAST
LIMIT 5
"""

CLAIMS_FOR_YEAR = f"""
SELECT py.name AS payer_organization, e.payer_coverage, e.id AS encounter_id, e.total_claim_cost
FROM encounters e LEFT JOIN payers py ON e.payer = py.id
WHERE starts_with(e.start_time, '2022')
ORDER BY {_nn('e.total_claim_cost')} DESC NULLS LAST, encounter_id
"""

CLAIMS_FOR_YEAR_GUARDED = f"""
WITH e AS (SELECT * FROM encounters WHERE regexp_matches(id, '^[0-9a-f]')),
     py AS (SELECT * FROM payers WHERE regexp_matches(id, '^[0-9a-f]'))
SELECT py.name AS payer_organization, e.payer_coverage, e.id AS encounter_id, e.total_claim_cost
FROM e LEFT JOIN py ON e.payer = py.id
WHERE starts_with(e.start_time, '2022')
ORDER BY {_nn('e.total_claim_cost')} DESC NULLS LAST, encounter_id
"""

ENCOUNTERS_PER_YEAR = f"""
SELECT CAST(year({_ts('start_time')}) AS INTEGER) AS year, count(*) AS encounters
FROM encounters WHERE {_ts('start_time')} IS NOT NULL GROUP BY 1
"""

CLASS_SHARE_PER_YEAR = f"""
WITH c AS (
  SELECT CAST(year({_ts('start_time')}) AS INTEGER) AS year, encounterclass, count(*) AS encounters
  FROM encounters WHERE {_ts('start_time')} IS NOT NULL GROUP BY 1, 2)
SELECT year, encounterclass, encounters, encounters * 100.0 / sum(encounters) OVER (PARTITION BY year) AS pct FROM c
"""

ENCOUNTER_LENGTH_SPLIT = f"""
WITH d AS (SELECT {_secs('stop_time')} - {_secs('start_time')} AS d FROM encounters),
     c AS (SELECT d > 24 * 3600 AS over_threshold, count(*) AS encounters FROM d WHERE d IS NOT NULL GROUP BY 1)
SELECT over_threshold, encounters, encounters * 100.0 / sum(encounters) OVER () AS pct FROM c
"""

ZERO_COVERAGE_SHARE = """
SELECT CAST(count(*) FILTER (WHERE payer_coverage = 0) AS BIGINT) AS zero_coverage, count(*) AS encounters,
       CASE WHEN count(*) = 0 THEN NULL ELSE count(*) FILTER (WHERE payer_coverage = 0) * 100.0 / count(*) END AS pct
FROM encounters
"""

MOST_FREQUENT_PROCEDURES = f"""
SELECT code, description, count(*) AS performed, avg({_nn('base_cost')}) AS avg_base_cost
FROM procedures GROUP BY code, description
ORDER BY performed DESC, code ASC NULLS LAST, description ASC NULLS LAST LIMIT 10
"""

PRICIEST_PROCEDURE_TYPES = f"""
SELECT code, description, count(*) AS performed, avg({_nn('base_cost')}) AS avg_base_cost
FROM procedures GROUP BY code, description
ORDER BY avg_base_cost DESC NULLS LAST, code ASC NULLS LAST, description ASC NULLS LAST LIMIT 10
"""

AVG_CLAIM_BY_PAYER = f"""
WITH g AS (SELECT payer AS payer_id, count(*) AS encounters, avg({_nn('total_claim_cost')}) AS avg_claim_cost
           FROM encounters GROUP BY payer)
SELECT g.payer_id, py.name AS payer_name, g.encounters, g.avg_claim_cost FROM g LEFT JOIN payers py ON g.payer_id = py.id
"""

PATIENTS_PER_QUARTER = f"""
SELECT CAST(year({_ts('start_time')}) AS INTEGER) AS year, CAST(quarter({_ts('start_time')}) AS INTEGER) AS quarter,
       count(DISTINCT patient) AS patients
FROM encounters WHERE {_ts('start_time')} IS NOT NULL AND patient IS NOT NULL GROUP BY 1, 2
"""

_READMISSION_FLAGS = f"""
WITH e AS (
  SELECT DISTINCT id, patient, encounterclass, {_secs('start_time')} AS s, {_secs('stop_time')} AS t
  FROM encounters WHERE patient IS NOT NULL AND {_ts('start_time')} IS NOT NULL),
w AS (
  SELECT *, max(t) OVER (PARTITION BY patient ORDER BY s, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM e),
f AS (SELECT *, coalesce(s - prior BETWEEN 0 AND 30 * 86400, false) AS readmission FROM w)
"""

READMITTED_PATIENTS = (
    _READMISSION_FLAGS
    + """
SELECT count(DISTINCT patient) AS patients, CAST(count(*) AS BIGINT) AS readmissions FROM f WHERE readmission
"""
)

TOP_READMITTED_PATIENTS = (
    _READMISSION_FLAGS
    + """
, c AS (SELECT patient AS patient_id, count(*) AS readmissions FROM f WHERE readmission GROUP BY patient),
  pa AS (SELECT DISTINCT id, first, last FROM patients)
SELECT c.patient_id, pa.first || ' ' || pa.last AS patient_name, c.readmissions
FROM c LEFT JOIN pa ON c.patient_id = pa.id
ORDER BY readmissions DESC, patient_id LIMIT 10
"""
)

READMISSION_RATE_BY_CLASS = (
    _READMISSION_FLAGS
    + """
SELECT encounterclass, count(*) AS encounters, count(*) FILTER (WHERE readmission) AS readmissions,
       count(*) FILTER (WHERE readmission) * 100.0 / count(*) AS pct
FROM f GROUP BY encounterclass
"""
)

PATIENT_ENCOUNTER_HISTORY = f"""
WITH e AS (
  SELECT DISTINCT id, patient, {_secs('start_time')} AS s, {_secs('stop_time')} AS t, {_ts('start_time')} AS ts,
         {_nn('total_claim_cost')} AS cost
  FROM encounters WHERE patient IS NOT NULL AND {_ts('start_time')} IS NOT NULL),
w AS (
  SELECT *, max(t) OVER (PARTITION BY patient ORDER BY s, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM e)
SELECT patient AS patient_id, count(*) AS encounters, min(ts) AS first_start, max(ts) AS last_start,
       sum(cost) AS total_claim_cost, CAST(count(*) FILTER (WHERE s - prior BETWEEN 0 AND 2592000) AS BIGINT) AS readmissions
FROM w GROUP BY patient
"""

PAYER_CLAIMS_PER_YEAR = f"""
WITH g AS (
  SELECT payer AS payer_id, CAST(year({_ts('start_time')}) AS INTEGER) AS year, count(*) AS encounters,
         sum({_nn('total_claim_cost')}) AS total_claim_cost, sum({_nn('payer_coverage')}) AS total_coverage
  FROM encounters WHERE {_ts('start_time')} IS NOT NULL GROUP BY 1, 2)
SELECT g.payer_id, g.year, py.name AS payer_name, g.encounters, g.total_claim_cost, g.total_coverage
FROM g LEFT JOIN payers py ON g.payer_id = py.id
"""

ORGANIZATION_ENCOUNTERS_PER_YEAR = f"""
WITH g AS (
  SELECT organization AS organization_id, CAST(year({_ts('start_time')}) AS INTEGER) AS year, count(*) AS encounters
  FROM encounters WHERE {_ts('start_time')} IS NOT NULL GROUP BY 1, 2)
SELECT g.organization_id, g.year, o.name AS organization_name, g.encounters
FROM g LEFT JOIN organizations o ON g.organization_id = o.id
"""

PROCEDURE_COST_BY_CLASS = f"""
WITH e AS (SELECT DISTINCT * FROM encounters)
SELECT e.encounterclass, count(*) AS procedures, sum({_nn('p.base_cost')}) AS total_base_cost,
       avg({_nn('p.base_cost')}) AS avg_base_cost
FROM procedures p JOIN e ON p.encounter = e.id GROUP BY e.encounterclass
"""

PATIENT_COUNTS_BY_STATE = """
SELECT state, gender, count(DISTINCT id) AS patients, count(DISTINCT CASE WHEN deathdate IS NOT NULL THEN id END) AS deceased
FROM patients GROUP BY state, gender
"""

HOSPITAL_ORPHAN_REFERENCES = """
SELECT 'procedures.encounter' AS reference, count(*) AS rows, count(*) FILTER (WHERE encounter IS NULL) AS null_refs,
       count(*) FILTER (WHERE encounter IS NOT NULL AND encounter NOT IN (SELECT id FROM encounters WHERE id IS NOT NULL)) AS unmatched
FROM procedures
UNION ALL
SELECT 'procedures.patient', count(*), count(*) FILTER (WHERE patient IS NULL),
       count(*) FILTER (WHERE patient IS NOT NULL AND patient NOT IN (SELECT id FROM patients WHERE id IS NOT NULL))
FROM procedures
UNION ALL
SELECT 'encounters.patient', count(*), count(*) FILTER (WHERE patient IS NULL),
       count(*) FILTER (WHERE patient IS NOT NULL AND patient NOT IN (SELECT id FROM patients WHERE id IS NOT NULL))
FROM encounters
UNION ALL
SELECT 'encounters.payer', count(*), count(*) FILTER (WHERE payer IS NULL),
       count(*) FILTER (WHERE payer IS NOT NULL AND payer NOT IN (SELECT id FROM payers WHERE id IS NOT NULL))
FROM encounters
UNION ALL
SELECT 'encounters.organization', count(*), count(*) FILTER (WHERE organization IS NULL),
       count(*) FILTER (WHERE organization IS NOT NULL AND organization NOT IN (SELECT id FROM organizations WHERE id IS NOT NULL))
FROM encounters
"""

ENCOUNTER_DURATION_QUARTILES = f"""
WITH d AS (SELECT encounterclass, CAST({_secs('stop_time')} - {_secs('start_time')} AS DOUBLE) AS d
           FROM encounters WHERE encounterclass IS NOT NULL)
SELECT encounterclass, count(*) AS n, quantile_cont(d, 0.25) AS q1, quantile_cont(d, 0.5) AS median,
       quantile_cont(d, 0.75) AS q3
FROM d WHERE d IS NOT NULL GROUP BY encounterclass
"""

PROCEDURE_DURATION_BY_CODE = f"""
WITH d AS (SELECT code, CAST({_secs('stop_time')} - {_secs('start_time')} AS DOUBLE) AS d FROM procedures),
q AS (SELECT code, count(*) AS n, quantile_cont(d, 0.25) AS q1, quantile_cont(d, 0.5) AS median,
             quantile_cont(d, 0.75) AS q3
      FROM d WHERE d IS NOT NULL AND code IS NOT NULL GROUP BY code)
SELECT *, q3 - q1 AS iqr FROM q
"""

HOSPITAL_CATALOG_REGISTER = """
SELECT 'payers' AS table_name, count(*) AS rows FROM payers
UNION ALL SELECT 'organizations', count(*) FROM organizations
UNION ALL SELECT 'patients', count(*) FROM patients
UNION ALL SELECT 'encounters', count(*) FROM encounters
UNION ALL SELECT 'procedures', count(*) FROM procedures
"""


def _ingest(table: str, column: str, pattern: str) -> str:
    ok = f"coalesce(regexp_matches({column}, '{pattern}'), false)"
    return (
        f"SELECT '{table}' AS table_name, count(*) AS rows_in, count(*) FILTER (WHERE {ok}) AS rows_written, "
        f"count(*) FILTER (WHERE NOT {ok}) AS rows_quarantined FROM {table}"
    )


HOSPITAL_PARQUET_INGEST = "\nUNION ALL\n".join(
    [
        _ingest("payers", "id", "^[0-9a-f]"),
        _ingest("organizations", "id", "^[0-9a-f]"),
        _ingest("patients", "id", "^[0-9a-f]"),
        _ingest("encounters", "id", "^[0-9a-f]"),
        _ingest("procedures", "start_time", "^[0-9]{4}-"),
    ]
)

PROCEDURES_STREAM_CODE_COUNTS = f"""
SELECT code, description, count(*) AS performed, sum({_nn('base_cost')}) AS total_base_cost
FROM procedures GROUP BY code, description
"""
