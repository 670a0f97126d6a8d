"""SQL fragments shared by the SQL formulations that check the jobs.

The SQL formulations are plain SQL over the raw tables (registered as
views under their table names) and are used by the test suite to compare
each job with an independent formulation.
"""

#: Java-style trim: drop every character up to U+0020 at both ends.
JAVA_TRIM = r"regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"

#: The 12-hour export timestamp format of the incident data.
TWELVE_HOUR = "try_strptime({x}, '%m/%d/%Y %I:%M:%S %p')"

#: Latest version of each incident report.
CURRENT_REPORTS = f"""
SELECT * EXCLUDE (rn_) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY id ORDER BY {TWELVE_HOUR.format(x='updated_on')} DESC NULLS LAST) AS rn_
  FROM incidents) WHERE rn_ = 1
"""

#: Current reports with the parsed occurrence time ``ts``.
CURRENT_WITH_TS = f"""
SELECT *, CAST({TWELVE_HOUR.format(x='date')} AS TIMESTAMP) AS ts FROM ({CURRENT_REPORTS}) c
"""
