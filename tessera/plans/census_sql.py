"""What the daily census returns, as a DuckDB statement that looks at every arrival of a day."""

ORGANIZATION_DAILY_CENSUS = r"""
WITH distinct_rows AS (SELECT DISTINCT id, organization, patient, start_time, stop_time FROM encounters),
parsed AS (
    SELECT organization, patient,
        CASE WHEN regexp_full_match(start_time, '\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d)?Z')
            THEN try_cast(replace(start_time, 'Z', '') AS TIMESTAMP) END AS a,
        CASE WHEN regexp_full_match(stop_time, '\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d)?Z')
            THEN try_cast(replace(stop_time, 'Z', '') AS TIMESTAMP) END AS b
    FROM distinct_rows
),
stays AS (SELECT row_number() OVER () AS stay, * FROM parsed WHERE b > a AND organization IS NOT NULL),
days AS (
    SELECT stay, organization, patient, a, b,
        unnest(generate_series(date_trunc('day', a), b - INTERVAL 1 SECOND, INTERVAL 1 DAY)) AS day
    FROM stays
),
moments AS (SELECT DISTINCT organization, day, greatest(a, day) AS at FROM days),
present AS (
    SELECT m.organization, m.day, m.at, count(*) AS n
    FROM moments m JOIN days d ON d.organization = m.organization AND d.day = m.day AND d.a <= m.at AND d.b > m.at
    GROUP BY ALL
),
peaks AS (SELECT organization, day, max(n) AS peak FROM present GROUP BY ALL),
counts AS (SELECT organization, day, count(*) AS encounters, count(DISTINCT patient) AS patients FROM days GROUP BY ALL)
SELECT c.organization, o.name, c.day::DATE, c.encounters, c.patients, p.peak
FROM counts c JOIN peaks p USING (organization, day) LEFT JOIN organizations o ON o.id = c.organization
"""
