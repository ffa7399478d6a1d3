"""Reference SQL for the spelling jobs, for DuckDB over the raw tables."""

from panelscope.plans.spellings import SEGMENT_VALUES

CITY_SPELLING_MAP_SQL = r"""
WITH spelled AS (
  SELECT reporting_city, count(*) AS row_count,
    trim(regexp_replace(lower(nfc_normalize(reporting_city)), '\s+', ' ', 'g')) AS city
  FROM provider_weekly WHERE reporting_city IS NOT NULL GROUP BY reporting_city
)
SELECT reporting_city,
  first_value(reporting_city) OVER (PARTITION BY city ORDER BY row_count DESC, reporting_city) AS standard_city, row_count
FROM spelled
"""


def _near(table: str, column: str, known: list[str]) -> str:
    names = ", ".join(f"('{k}')" for k in known)
    return rf"""
SELECT '{table}' AS table_name, '{column}' AS column_name, value, segment_value, row_count FROM (
  SELECT {column} AS value, count(*) AS row_count FROM {table} WHERE {column} NOT IN ({names}) GROUP BY 1
), (VALUES {names}) s(segment_value),
LATERAL (SELECT levenshtein(lower(regexp_replace(value, '\s', '', 'g')), lower(replace(segment_value, ' ', ''))) AS edits)
WHERE edits <= 1 QUALIFY row_number() OVER (PARTITION BY value ORDER BY edits, segment_value) = 1"""


MISSPELLED_SEGMENTS_SQL = " UNION ALL ".join(
    f"({_near(table, column, known)})" for table, columns in SEGMENT_VALUES.items() for column, known in columns.items())
