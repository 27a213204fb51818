"""DuckDB reference SQL for ``gangway.queries.ingest``."""

from gangway.queries.inputs_sql import OUTCOMES, TRAIN

_CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'

_SPLIT_LINES = rf"""(
    SELECT *, CASE WHEN regexp_full_match(text, '({_CSV_FIELD_PATTERN})(,({_CSV_FIELD_PATTERN}))*') THEN list_transform(
            regexp_extract_all(text || ',', '({_CSV_FIELD_PATTERN}),', 1),
            lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END) END AS fields
    FROM (SELECT *, nullif(regexp_replace(line_text, '\r\z', ''), '') AS text FROM manifest_lines))"""


def _type_mismatch_clause(position: int, column: str, sql_type: str) -> str:
    pattern = r"-?[0-9]+(\.[0-9]+)?" if sql_type == "double" else "-?[0-9]+"
    type_check = f"regexp_full_match(f[{position}], '{pattern}') AND isfinite(TRY_CAST(f[{position}] AS {sql_type}))"
    return f"WHEN f[{position}] IS NOT NULL AND ({type_check}) IS NOT TRUE THEN '{column} does not fit {sql_type}'"


CLASSIFIED_LINES = f"""(
    SELECT *, text IS NULL OR text LIKE 'PassengerId,%' AS skipped,
        CASE WHEN fields IS NULL THEN 'wrong quoting'
            WHEN len(f) != 12 THEN 'wrong number of fields'
            WHEN f[1] IS NULL THEN 'passenger_id is empty'
            WHEN labelled AND coalesce(f[2], '') NOT IN ('0', '1') THEN 'survived is not 0 or 1'
            {_type_mismatch_clause(1, "passenger_id", "bigint")} {_type_mismatch_clause(3, "pclass", "int")} {_type_mismatch_clause(6, "age", "double")}
            {_type_mismatch_clause(7, "sibsp", "int")} {_type_mismatch_clause(8, "parch", "int")} {_type_mismatch_clause(10, "fare", "double")}
        END AS reason
    FROM (
        SELECT *, list_transform(
            CASE WHEN labelled THEN fields ELSE fields[:1] || [''] || fields[2:] END, lambda x: nullif(x, '')) AS f
        FROM {_SPLIT_LINES}))"""

LOAD_MANIFEST_CSV = f"""
SELECT file_id, line_no, f[1]::BIGINT AS passenger_id, f[2]::INT AS survived, f[3]::INT AS pclass, f[4] AS full_name,
    f[5] AS sex, f[6]::DOUBLE AS age, f[7]::INT AS sibsp, f[8]::INT AS parch, f[9] AS ticket, f[10]::DOUBLE AS fare,
    f[11] AS cabin, f[12] AS embarked
FROM {CLASSIFIED_LINES} WHERE NOT skipped AND reason IS NULL"""

QUARANTINE_REASONS = f"""
SELECT file_id, reason, count(*) AS bad_lines, min(line_no) AS first_line_no
FROM {CLASSIFIED_LINES} WHERE NOT skipped AND reason IS NOT NULL GROUP BY ALL"""

INFER_MANIFEST_SCHEMA = rf"""
WITH lines AS {_SPLIT_LINES},
headers AS (
    SELECT file_id, text, len(fields) AS width, generate_subscripts(fields, 1) AS field_no,
        unnest(fields) AS column_name
    FROM lines WHERE line_no = 1),
cells AS (
    SELECT h.file_id, h.field_no, h.column_name, l.fields[h.field_no] AS value
    FROM headers h LEFT JOIN lines l ON l.file_id = h.file_id AND l.text != h.text AND len(l.fields) = h.width)
SELECT file_id, field_no::INT AS field_no, column_name,
    CASE WHEN bool_and(regexp_full_match(value, '-?[0-9]{{1,18}}')) THEN 'bigint'
        WHEN bool_and(regexp_full_match(value, '(-?[0-9]+(\.[0-9]+)?)?')) THEN 'double'
        ELSE 'string' END AS inferred_type,
    count(value) AS records, count(*) FILTER (value = '') AS empty_fields
FROM cells GROUP BY file_id, field_no, column_name"""

EXPORT_PASSENGERS_CSV = f"""
SELECT * REPLACE (nullif(full_name, '') AS full_name, nullif(sex, '') AS sex, nullif(ticket, '') AS ticket,
    nullif(cabin, '') AS cabin, nullif(embarked, '') AS embarked)
FROM {TRAIN}"""

ATTACH_OUTCOMES = f"""
SELECT passenger_id, pclass, sex, survived, coalesce(reports, 0) AS reports, coalesce(conflicting, false) AS conflicting
FROM passengers_past
LEFT JOIN {OUTCOMES} USING (passenger_id)
LEFT JOIN (
    SELECT passenger_id, count(DISTINCT report_id) AS reports, count(DISTINCT survived) = 2 AS conflicting
    FROM outcome_reports WHERE survived IS NOT NULL GROUP BY passenger_id) USING (passenger_id)"""
