"""DuckDB-dialect SQL stating what the jobs return, used to test them.

These are independent restatements over views named after the tables (row
numbers and QUALIFY where the jobs use aggregates), not the jobs' code path.
Shared pieces (CSV split, datetime parse, integer cast, load rules) are
fragments composed into one statement per job.
"""

from __future__ import annotations

AS_OF = "TIMESTAMP '2026-01-01 00:00:00'"
CUTOFF_UTC = "TIMESTAMPTZ '2023-01-01 00:00:00+00'"
YEAR_START, YEAR_END = "TIMESTAMP '2021-01-01 00:00:00'", "TIMESTAMP '2022-01-01 00:00:00'"

_TOKEN = r""",("(?:[^"]|"")*"[^,]*|"(?:[^"]|"")*$|[^,]*)"""
_QUOTED = r"""^"((?:[^"]|"")*)"?(.*)$"""
_ISO = (r"([0-9]{4})-(1[0-2]|0[1-9]|[1-9])-(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])"
        r"[Tt](2[0-3]|[01][0-9]|[0-9]):([0-5][0-9]|[0-9]):([0-5][0-9]|[0-9])[Zz]")


def split(line: str) -> str:
    """CSV fields of ``line`` as a VARCHAR list."""
    return (f"CASE WHEN {line} = '' THEN []::VARCHAR[] ELSE list_transform("
            f"regexp_extract_all(',' || {line}, '{_TOKEN}', 1), "
            f"lambda t: CASE WHEN starts_with(t, '\"') THEN replace(regexp_extract(t, '{_QUOTED}', 1), '\"\"', '\"')"
            f" || regexp_extract(t, '{_QUOTED}', 2) ELSE t END) END")


def parse(t: str) -> str:
    """Wall clock written by ``t`` in the strict ISO form, else NULL."""
    parts = [f"lpad(trim(regexp_extract({t}, '{_ISO}', {g})), 2, '0')" for g in range(2, 7)]
    norm = (f"regexp_extract({t}, '{_ISO}', 1) || '-' || {parts[0]} || '-' || {parts[1]} || ' ' || "
            f"{parts[2]} || ':' || {parts[3]} || ':' || {parts[4]}")
    return (f"(CASE WHEN regexp_full_match({t}, '{_ISO}') AND left({t}, 4) <> '0000' "
            f"THEN try_cast({norm} AS TIMESTAMP) END)")


def as_int(t: str) -> str:
    """BIGINT of a 32-bit integer written as text (spaces trimmed), else NULL."""
    return (f"(CASE WHEN regexp_full_match(trim({t}), '[+-]?[0-9]+') "
            f"THEN try_cast(trim({t}) AS INTEGER)::BIGINT END)")


def too_long(t: str) -> str:
    return f"(length(rtrim({t})) > 100)"


HIRE_ERROR = (
    "CASE WHEN len(fields) <> 5 THEN 'Invalid number of columns' "
    + " ".join(f"WHEN fields[{i + 1}] = '' THEN 'Missing value for {f}'"
               for i, f in enumerate(["id", "name", "datetime", "department_id", "job_id"]))
    + f" WHEN {parse('fields[3]')} IS NULL THEN 'Invalid datetime format'"
    + f" WHEN {parse('fields[3]')} > {AS_OF} THEN 'Hire datetime cannot be in the future' END")
DIM_ERROR = "CASE WHEN len(fields) <> 2 THEN 'Invalid number of columns' END"


def checked(name: str, table: str, error: str) -> str:
    """CTEs ``{name}_checked`` (all distinct lines, with refused and error)
    and ``{name}_accepted`` (accepted lines of readable files)."""
    return f"""
{name}_lines AS (SELECT DISTINCT file_name, delivered_at, line_no, line FROM {table}),
{name}_split AS (SELECT *, NOT coalesce(ends_with(file_name, '.csv'), false) AS refused,
                        {split('line')} AS fields FROM {name}_lines),
{name}_checked AS (SELECT *, {error} AS error FROM {name}_split),
{name}_accepted AS (SELECT * FROM {name}_checked WHERE NOT refused AND error IS NULL)"""


HIRES_CHECKED = checked("hire", "hire_lines", HIRE_ERROR)
DEPS_CHECKED = checked("dep", "department_lines", DIM_ERROR)
JOBS_CHECKED = checked("job", "job_lines", DIM_ERROR)

HIRE_STAGING = HIRES_CHECKED + """,
hire_staging AS (
  SELECT fields[1] AS id, fields[2] AS name, fields[3] AS datetime, fields[4] AS department_id,
         fields[5] AS job_id
  FROM hire_accepted
  QUALIFY row_number() OVER (PARTITION BY fields[1] ORDER BY delivered_at DESC, file_name DESC,
                                                          line_no DESC) = 1)"""


def dim_staging(name: str, label: str) -> str:
    return f""",
{name}_staging AS (
  SELECT fields[1] AS id, fields[2] AS {label} FROM {name}_accepted
  QUALIFY row_number() OVER (PARTITION BY fields[1] ORDER BY delivered_at DESC, file_name DESC,
                                                          line_no DESC) = 1)"""


DEP_STAGING = DEPS_CHECKED + dim_staging("dep", "department")
JOB_STAGING = JOBS_CHECKED + dim_staging("job", "job")

def hire_reasoned(deps: str = "dim_departments", jobs: str = "dim_jobs") -> str:
    return HIRE_STAGING + f""",
hire_typed AS (
  SELECT id, {as_int('id')} AS id_employee, name, {parse('datetime')} AS hire_datetime,
         {as_int('department_id')} AS id_department, {as_int('job_id')} AS id_job, department_id, job_id
  FROM hire_staging),
hire_reasoned AS (
  SELECT t.*, CASE
    WHEN t.id_employee IS NULL THEN 'id not an integer'
    WHEN t.id_department IS NULL THEN 'department_id not an integer'
    WHEN t.id_job IS NULL THEN 'job_id not an integer'
    WHEN NOT EXISTS (SELECT 1 FROM {deps} d WHERE d.id_department = t.id_department) THEN 'unknown department'
    WHEN NOT EXISTS (SELECT 1 FROM {jobs} j WHERE j.id_job = t.id_job) THEN 'unknown job'
    WHEN {too_long('t.name')} THEN 'name too long'
    WHEN (SELECT count(*) FROM hire_typed o WHERE o.id_employee = t.id_employee) > 1 THEN 'repeated id'
  END AS reason
  FROM hire_typed t),
hire_valid AS (
  SELECT id_employee, name, hire_datetime, id_department, id_job FROM hire_reasoned WHERE reason IS NULL)"""


HIRE_REASONED = hire_reasoned()


def dim_reasoned(name: str, label: str) -> str:
    return f""",
{name}_typed AS (SELECT id, {label} AS label, {as_int('id')} AS id_value FROM {name}_staging),
{name}_reasoned AS (
  SELECT t.*, CASE
    WHEN t.id_value IS NULL THEN 'id not an integer'
    WHEN {too_long('t.label')} THEN 'label too long'
    WHEN (SELECT count(DISTINCT o.label) FROM {name}_typed o WHERE o.id_value = t.id_value) > 1
      THEN 'conflicting labels'
  END AS reason FROM {name}_typed t),
{name}_source AS (SELECT DISTINCT id_value AS id, label FROM {name}_reasoned WHERE reason IS NULL)"""


DEP_REASONED = DEP_STAGING + dim_reasoned("dep", "department")
JOB_REASONED = JOB_STAGING + dim_reasoned("job", "job")


def dim_actions(name: str, table: str, key: str, label: str) -> str:
    return f""",
{name}_actions AS (
  SELECT coalesce(d.{key}, s.id) AS id,
         CASE WHEN d._stored IS NULL THEN 'insert' WHEN s._staged IS NULL THEN 'retain'
              WHEN d.{label} IS NOT DISTINCT FROM s.label THEN 'unchanged' ELSE 'update' END AS action,
         d.{label} AS old_label, s.label AS new_label, d.created_timestamp, d.updated_timestamp
  FROM (SELECT *, true AS _stored FROM {table}) d
  FULL OUTER JOIN (SELECT *, true AS _staged FROM {name}_source) s ON d.{key} = s.id),
{name}_refreshed AS (
  SELECT id AS {key},
         CASE WHEN action IN ('insert', 'update') THEN new_label ELSE old_label END AS {label},
         CASE WHEN action = 'insert' THEN {AS_OF} ELSE created_timestamp END AS created_timestamp,
         CASE WHEN action = 'update' THEN {AS_OF} ELSE updated_timestamp END AS updated_timestamp
  FROM {name}_actions)"""


DEP_ACTIONS = DEP_REASONED + dim_actions("dep", "dim_departments", "id_department", "department")
JOB_ACTIONS = JOB_REASONED + dim_actions("job", "dim_jobs", "id_job", "job")

def hire_actions(deps: str = "dim_departments", jobs: str = "dim_jobs") -> str:
    return hire_reasoned(deps, jobs) + """,
hire_actions AS (
  SELECT coalesce(f.id_employee, v.id_employee) AS id_employee,
         CASE WHEN f._stored IS NULL THEN 'insert' WHEN v._staged IS NULL THEN 'retain'
              ELSE 'update' END AS action,
         CASE WHEN f._stored AND v._staged THEN NOT (
              f.name IS NOT DISTINCT FROM v.name AND f.hire_datetime IS NOT DISTINCT FROM v.hire_datetime
              AND f.id_department IS NOT DISTINCT FROM v.id_department
              AND f.id_job IS NOT DISTINCT FROM v.id_job) END AS changed,
         f.name AS old_name, v.name AS new_name, f.hire_datetime AS old_hire_datetime,
         v.hire_datetime AS new_hire_datetime, f.id_department AS old_id_department,
         v.id_department AS new_id_department, f.id_job AS old_id_job, v.id_job AS new_id_job,
         f.created_timestamp, f.updated_timestamp
  FROM (SELECT *, true AS _stored FROM fact_hired_employees) f
  FULL OUTER JOIN (SELECT *, true AS _staged FROM hire_valid) v ON f.id_employee = v.id_employee),
hire_refreshed AS (
  SELECT id_employee,
         CASE WHEN action = 'retain' THEN old_name ELSE new_name END AS name,
         CASE WHEN action = 'retain' THEN old_hire_datetime ELSE new_hire_datetime END AS hire_datetime,
         CASE WHEN action = 'retain' THEN old_id_department ELSE new_id_department END AS id_department,
         CASE WHEN action = 'retain' THEN old_id_job ELSE new_id_job END AS id_job,
         CASE WHEN action = 'insert' THEN """ + AS_OF + """ ELSE created_timestamp END AS created_timestamp,
         CASE WHEN action = 'insert' THEN NULL ELSE updated_timestamp END AS updated_timestamp
  FROM hire_actions)"""


HIRE_ACTIONS = hire_actions()


def replay(where: str, deps: str = "dim_departments", jobs: str = "dim_jobs",
           start: str = "fact_hired_employees") -> str:
    """Apply the hire deliveries selected by ``where`` one by one, stated as:
    per employee the valid row of the latest delivery that has one."""
    return HIRES_CHECKED + f""",
d_staged AS (
  SELECT file_name, delivered_at, fields[1] AS id, fields[2] AS name, fields[3] AS datetime,
         fields[4] AS department_id, fields[5] AS job_id
  FROM hire_accepted WHERE {where}
  QUALIFY row_number() OVER (PARTITION BY file_name, delivered_at, fields[1]
                             ORDER BY line_no DESC) = 1),
d_typed AS (
  SELECT file_name, delivered_at, {as_int('id')} AS id_employee, name, {parse('datetime')} AS hire_datetime,
         {as_int('department_id')} AS id_department, {as_int('job_id')} AS id_job FROM d_staged),
d_valid AS (
  SELECT * FROM d_typed t
  WHERE id_employee IS NOT NULL AND id_department IS NOT NULL AND id_job IS NOT NULL
    AND id_department IN (SELECT id_department FROM {deps}) AND id_job IN (SELECT id_job FROM {jobs})
    AND NOT {too_long('name')}
    AND (SELECT count(*) FROM d_typed o WHERE o.file_name = t.file_name AND o.delivered_at = t.delivered_at
         AND o.id_employee = t.id_employee) = 1),
d_latest AS (
  SELECT * FROM d_valid
  QUALIFY row_number() OVER (PARTITION BY id_employee ORDER BY delivered_at DESC, file_name DESC) = 1),
replayed AS (
  SELECT coalesce(f.id_employee, l.id_employee) AS id_employee,
         CASE WHEN l.id_employee IS NULL THEN f.name ELSE l.name END AS name,
         CASE WHEN l.id_employee IS NULL THEN f.hire_datetime ELSE l.hire_datetime END AS hire_datetime,
         CASE WHEN l.id_employee IS NULL THEN f.id_department ELSE l.id_department END AS id_department,
         CASE WHEN l.id_employee IS NULL THEN f.id_job ELSE l.id_job END AS id_job,
         CASE WHEN f._stored IS NULL THEN {AS_OF} ELSE f.created_timestamp END AS created_timestamp,
         CASE WHEN f._stored IS NULL THEN NULL ELSE f.updated_timestamp END AS updated_timestamp
  FROM (SELECT *, true AS _stored FROM {start}) f FULL OUTER JOIN d_latest l ON f.id_employee = l.id_employee)"""


def quarterly(fact: str, deps: str, jobs: str) -> str:
    return f"""
SELECT d.department, j.job,
       count(*) FILTER (WHERE quarter(f.hire_datetime) = 1)::BIGINT AS q1,
       count(*) FILTER (WHERE quarter(f.hire_datetime) = 2)::BIGINT AS q2,
       count(*) FILTER (WHERE quarter(f.hire_datetime) = 3)::BIGINT AS q3,
       count(*) FILTER (WHERE quarter(f.hire_datetime) = 4)::BIGINT AS q4
FROM {fact} f JOIN {deps} d ON f.id_department = d.id_department JOIN {jobs} j ON f.id_job = j.id_job
WHERE f.hire_datetime >= {YEAR_START} AND f.hire_datetime < {YEAR_END}
GROUP BY d.department, j.job"""


DEPT_COUNTS_2021 = f"""
dept_counts AS (
  SELECT d.id_department AS id, d.department, count(*)::BIGINT AS hired
  FROM fact_hired_employees f JOIN dim_departments d ON f.id_department = d.id_department
  WHERE f.hire_datetime >= {YEAR_START} AND f.hire_datetime < {YEAR_END}
  GROUP BY d.id_department, d.department)"""

_SUMMARY = """
SELECT count(*)::BIGINT AS records,
       count(*) FILTER (WHERE error IS NULL)::BIGINT AS total_processed,
       count(*) FILTER (WHERE error IS NOT NULL)::BIGINT AS total_rejected,
       ceil(count(*) FILTER (WHERE error IS NULL) / 1000.0)::BIGINT AS total_batches,
       count(DISTINCT fields[1]) FILTER (WHERE error IS NULL)::BIGINT AS staged,
       CASE WHEN count(*) = 0 THEN 'empty' WHEN count(*) FILTER (WHERE error IS NULL) = 0 THEN 'all_invalid'
            ELSE 'loaded' END AS outcome
FROM {name}_checked WHERE NOT refused"""

_REJECTS = """
SELECT {feed}file_name, delivered_at, line_no, fields AS data, error
FROM {name}_checked WHERE NOT refused AND error IS NOT NULL"""

_AUDIT = """
SELECT '{feed}' AS feed, file_name, delivered_at, bool_or(refused) AS refused, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE NOT refused AND error IS NULL)::BIGINT AS accepted,
       count(*) FILTER (WHERE NOT refused AND error IS NOT NULL)::BIGINT AS rejected,
       count(DISTINCT fields[1]) FILTER (WHERE NOT refused AND error IS NULL)::BIGINT AS ids
FROM {name}_checked GROUP BY file_name, delivered_at"""

_REFUSED = """
SELECT '{feed}' AS feed, file_name, delivered_at, count(DISTINCT line_no)::BIGINT AS line_count,
       'Only CSV files are allowed' AS message
FROM {table} WHERE NOT coalesce(ends_with(file_name, '.csv'), false) GROUP BY file_name, delivered_at"""

_REASON_COUNTS = """
SELECT '{feed}' AS feed, file_name, delivered_at, error, count(*)::BIGINT AS rejected
FROM {name}_checked WHERE NOT refused AND error IS NOT NULL GROUP BY file_name, delivered_at, error"""

_ALL_CHECKED = "WITH " + HIRES_CHECKED + "," + DEPS_CHECKED + "," + JOBS_CHECKED

QUERIES: dict[str, str] = {}

QUERIES["load_hires"] = "WITH " + HIRE_STAGING + "\nSELECT * FROM hire_staging"
QUERIES["load_departments"] = "WITH " + DEP_STAGING + "\nSELECT * FROM dep_staging"
QUERIES["load_jobs"] = "WITH " + JOB_STAGING + "\nSELECT * FROM job_staging"
QUERIES["hire_rejects"] = "WITH " + HIRES_CHECKED + _REJECTS.format(feed="", name="hire")
QUERIES["dimension_rejects"] = (
    "WITH " + DEPS_CHECKED + "," + JOBS_CHECKED
    + _REJECTS.format(feed="'departments' AS feed, ", name="dep") + "\nUNION ALL"
    + _REJECTS.format(feed="'jobs' AS feed, ", name="job"))
QUERIES["hire_load_summary"] = "WITH " + HIRES_CHECKED + _SUMMARY.format(name="hire")
QUERIES["dimension_load_summary"] = (
    "WITH " + DEPS_CHECKED + "," + JOBS_CHECKED
    + "\nSELECT 'departments' AS feed, * FROM (" + _SUMMARY.format(name="dep") + ")"
    + "\nUNION ALL SELECT 'jobs' AS feed, * FROM (" + _SUMMARY.format(name="job") + ")")
QUERIES["hire_csv_records"] = ("WITH hl AS (SELECT DISTINCT file_name, delivered_at, line_no, line FROM hire_lines)"
                               f"\nSELECT file_name, delivered_at, line_no, {split('line')} AS fields FROM hl")
QUERIES["dimension_csv_records"] = "\nUNION ALL\n".join(
    f"SELECT '{feed}' AS feed, file_name, delivered_at, line_no, {split('line')} AS fields "
    f"FROM (SELECT DISTINCT file_name, delivered_at, line_no, line FROM {table})"
    for feed, table in (("departments", "department_lines"), ("jobs", "job_lines")))
QUERIES["refused_files"] = "\nUNION ALL".join(
    _REFUSED.format(feed=f, table=t) for f, t in
    (("departments", "department_lines"), ("jobs", "job_lines"), ("hires", "hire_lines")))
QUERIES["reject_reason_counts"] = _ALL_CHECKED + "\nUNION ALL".join(
    _REASON_COUNTS.format(feed=f, name=n) for f, n in (("departments", "dep"), ("jobs", "job"), ("hires", "hire")))
QUERIES["delivery_load_audit"] = _ALL_CHECKED + "\nUNION ALL".join(
    _AUDIT.format(feed=f, name=n) for f, n in (("departments", "dep"), ("jobs", "job"), ("hires", "hire")))
QUERIES["hire_batch_progress"] = "WITH " + HIRES_CHECKED + """,
n AS (SELECT count(*) FILTER (WHERE NOT refused AND error IS NULL)::BIGINT AS n FROM hire_checked),
b AS (SELECT b.batch::BIGINT AS batch, least(b.batch * 1000, n.n)::BIGINT AS processed, n.n
      FROM n, range(1, ceil(n.n / 1000.0)::BIGINT + 1) AS b(batch))
SELECT batch, (processed - (batch - 1) * 1000)::BIGINT AS rows_in_batch, processed,
       'Processed ' || processed || ' rows'
       || CASE WHEN processed - (batch - 1) * 1000 < 1000 THEN ' (final batch)' ELSE '' END AS message
FROM b"""
QUERIES["superseded_hire_lines"] = "WITH " + HIRES_CHECKED + """,
ranked AS (
  SELECT fields[1] AS id, file_name, delivered_at, line_no,
         first_value(file_name) OVER w AS kept_file_name, first_value(delivered_at) OVER w AS kept_delivered_at,
         first_value(line_no) OVER w AS kept_line_no
  FROM hire_accepted
  WINDOW w AS (PARTITION BY fields[1] ORDER BY delivered_at DESC, file_name DESC, line_no DESC))
SELECT * FROM ranked
WHERE NOT (file_name = kept_file_name AND delivered_at = kept_delivered_at AND line_no = kept_line_no)"""
QUERIES["hire_datetime_parse"] = f"""
WITH hl AS (SELECT DISTINCT file_name, delivered_at, line_no, line FROM hire_lines),
f AS (SELECT {split('line')} AS fields FROM hl),
t AS (SELECT fields[3] AS text, count(*)::BIGINT AS lines FROM f WHERE len(fields) = 5 AND fields[3] <> ''
      GROUP BY fields[3])
SELECT text, {parse('text')} AS parsed, {parse('text')} > {AS_OF} AS future, lines FROM t"""
QUERIES["hire_corrections"] = "WITH " + HIRES_CHECKED + """
SELECT fields[1] AS id, count(DISTINCT (file_name, delivered_at))::BIGINT AS deliveries,
       count(DISTINCT (fields[2], fields[3], fields[4], fields[5]))::BIGINT AS versions,
       min(delivered_at) AS first_delivered_at, max(delivered_at) AS last_delivered_at
FROM hire_accepted GROUP BY fields[1]
HAVING count(DISTINCT (file_name, delivered_at)) >= 2
   AND count(DISTINCT (fields[2], fields[3], fields[4], fields[5])) >= 2"""
QUERIES["delivery_lag_report"] = "WITH " + HIRES_CHECKED + f"""
SELECT file_name, delivered_at, count(*)::BIGINT AS accepted_lines,
       min({parse('fields[3]')}) AS oldest_hire, max({parse('fields[3]')}) AS newest_hire,
       floor((epoch_us(delivered_at) - epoch_us(max({parse('fields[3]')}))) / 86400000000.0)::BIGINT AS lag_days
FROM hire_accepted GROUP BY file_name, delivered_at"""
QUERIES["typed_staged_hires"] = ("WITH " + HIRE_REASONED +
                                 "\nSELECT id, id_employee, name, hire_datetime, id_department, id_job FROM hire_typed")
QUERIES["hire_quarantine"] = ("WITH " + HIRE_REASONED +
                              "\nSELECT id, department_id, job_id, reason FROM hire_reasoned WHERE reason IS NOT NULL")
QUERIES["valid_staged_hires"] = "WITH " + HIRE_REASONED + "\nSELECT * FROM hire_valid"
QUERIES["orphan_staged_hires"] = "WITH " + HIRE_REASONED + """,
o AS (SELECT id, id_employee, id_department, id_job,
             id_department NOT IN (SELECT id_department FROM dim_departments) AS no_dep,
             id_job NOT IN (SELECT id_job FROM dim_jobs) AS no_job
      FROM hire_typed WHERE id_employee IS NOT NULL AND id_department IS NOT NULL AND id_job IS NOT NULL)
SELECT id, id_employee, id_department, id_job,
       CASE WHEN no_dep AND no_job THEN 'both' WHEN no_dep THEN 'department' ELSE 'job' END AS missing
FROM o WHERE no_dep OR no_job"""
QUERIES["dimension_quarantine"] = (
    "WITH " + DEP_STAGING[0:] + dim_reasoned("dep", "department") + "," + JOB_STAGING + dim_reasoned("job", "job")
    + "\nSELECT 'departments' AS feed, id, label, reason FROM dep_reasoned WHERE reason IS NOT NULL"
    + "\nUNION ALL SELECT 'jobs', id, label, reason FROM job_reasoned WHERE reason IS NOT NULL")
QUERIES["dimension_merge_source"] = (
    "WITH " + DEP_REASONED + "," + JOB_REASONED
    + "\nSELECT 'departments' AS feed, id, label FROM dep_source UNION ALL SELECT 'jobs', id, label FROM job_source")
QUERIES["department_merge_actions"] = "WITH " + DEP_ACTIONS + \
    "\nSELECT id, action, old_label, new_label FROM dep_actions"
QUERIES["job_merge_actions"] = "WITH " + JOB_ACTIONS + "\nSELECT id, action, old_label, new_label FROM job_actions"
QUERIES["refresh_departments"] = "WITH " + DEP_ACTIONS + "\nSELECT * FROM dep_refreshed"
QUERIES["refresh_jobs"] = "WITH " + JOB_ACTIONS + "\nSELECT * FROM job_refreshed"
QUERIES["matched_dimension_keys"] = (
    "WITH " + DEP_ACTIONS + "," + JOB_ACTIONS
    + "\nSELECT 'departments' AS feed, id_department AS id, department AS label FROM dep_refreshed"
    + " WHERE id_department IN (SELECT id_value FROM dep_typed)"
    + "\nUNION ALL SELECT 'jobs', id_job, job FROM job_refreshed WHERE id_job IN (SELECT id_value FROM job_typed)")
QUERIES["dimension_merge_stats"] = "WITH " + DEP_ACTIONS + "," + JOB_ACTIONS + "\n" + "\nUNION ALL\n".join(f"""
SELECT '{feed}' AS feed,
       (SELECT count(*) FROM {table})::BIGINT AS initial_count,
       (SELECT count(*) FROM {n}_refreshed)::BIGINT AS final_count,
       (SELECT count(*) FROM {n}_staging)::BIGINT AS total_processed,
       ((SELECT count(*) FROM {n}_refreshed) - (SELECT count(*) FROM {table}))::BIGINT AS inserted,
       (SELECT count(*) FROM {n}_refreshed WHERE {key} IN (SELECT id_value FROM {n}_typed))::BIGINT AS updated,
       (SELECT count(*) FROM {n}_actions WHERE action = 'update')::BIGINT AS changed,
       (SELECT count(*) FROM {n}_actions WHERE action = 'unchanged')::BIGINT AS unchanged,
       (SELECT count(*) FROM {n}_reasoned WHERE reason IS NOT NULL)::BIGINT AS quarantined"""
    for feed, n, table, key in (("departments", "dep", "dim_departments", "id_department"),
                                ("jobs", "job", "dim_jobs", "id_job")))
QUERIES["hire_merge_actions"] = "WITH " + HIRE_ACTIONS + "\nSELECT id_employee, action, changed FROM hire_actions"
QUERIES["hires_changed_by_merge"] = "WITH " + HIRE_ACTIONS + """
SELECT id_employee, old_name, new_name, old_hire_datetime, new_hire_datetime, old_id_department,
       new_id_department, old_id_job, new_id_job FROM hire_actions WHERE changed"""
QUERIES["hires_moved_year"] = "WITH " + HIRE_ACTIONS + """
SELECT id_employee, year(old_hire_datetime)::INTEGER AS old_year, year(new_hire_datetime)::INTEGER AS new_year
FROM hire_actions WHERE action = 'update' AND year(old_hire_datetime) <> year(new_hire_datetime)"""
QUERIES["stale_fact_rows"] = "WITH " + HIRE_REASONED + """
SELECT f.id_employee, min(r.reason) AS reason, f.id_department, f.id_job
FROM fact_hired_employees f JOIN hire_reasoned r ON r.id_employee = f.id_employee
WHERE r.reason IS NOT NULL GROUP BY f.id_employee, f.id_department, f.id_job"""
QUERIES["fact_merge_stats"] = "WITH " + HIRE_ACTIONS + """
SELECT (SELECT count(*) FROM fact_hired_employees)::BIGINT AS initial_count,
       (SELECT count(*) FROM hire_refreshed)::BIGINT AS final_count,
       (SELECT count(*) FROM hire_staging)::BIGINT AS total_processed,
       (SELECT count(*) FROM hire_valid)::BIGINT AS valid_records,
       ((SELECT count(*) FROM hire_staging) - (SELECT count(*) FROM hire_valid))::BIGINT AS invalid_records"""
QUERIES["refresh_hires"] = "WITH " + HIRE_ACTIONS + "\nSELECT * FROM hire_refreshed"
QUERIES["empty_staging_guard"] = "WITH " + HIRE_STAGING + "," + DEP_STAGING + "," + JOB_STAGING + """
SELECT 'departments' AS feed, (SELECT count(*) FROM dep_staging)::BIGINT AS staged_rows, true AS merge_allowed,
       NULL::VARCHAR AS message
UNION ALL SELECT 'jobs', (SELECT count(*) FROM job_staging)::BIGINT, true, NULL
UNION ALL SELECT 'hires', (SELECT count(*) FROM hire_staging)::BIGINT, (SELECT count(*) FROM hire_staging) > 0,
       CASE WHEN (SELECT count(*) FROM hire_staging) = 0 THEN 'No data found in staging table' END"""
QUERIES["staged_id_collisions"] = (
    "WITH " + HIRE_STAGING + "," + DEP_STAGING + "," + JOB_STAGING + "\n" + "\nUNION ALL\n".join(f"""
SELECT '{feed}' AS feed, {as_int('id')} AS id_value, list_sort(list(DISTINCT id)) AS raw_ids,
       {conflict} AS conflict
FROM {n}_staging WHERE {as_int('id')} IS NOT NULL GROUP BY {as_int('id')} HAVING count(DISTINCT id) >= 2"""
    for feed, n, conflict in (("departments", "dep", "count(DISTINCT department) > 1"),
                              ("jobs", "job", "count(DISTINCT job) > 1"), ("hires", "hire", "true"))))
QUERIES["table_row_counts"] = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t})::BIGINT AS row_count, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t}))::BIGINT AS distinct_rows"
    for t in ("department_lines", "job_lines", "hire_lines", "dim_departments", "dim_jobs", "fact_hired_employees"))

QUERIES["quarantine_reason_counts"] = (
    "WITH " + HIRE_REASONED + "," + DEP_REASONED + "," + JOB_REASONED + """
SELECT 'departments' AS feed, reason, count(*)::BIGINT AS rows FROM dep_reasoned WHERE reason IS NOT NULL GROUP BY reason
UNION ALL SELECT 'jobs', reason, count(*)::BIGINT FROM job_reasoned WHERE reason IS NOT NULL GROUP BY reason
UNION ALL SELECT 'hires', reason, count(*)::BIGINT FROM hire_reasoned WHERE reason IS NOT NULL GROUP BY reason""")

# -- stored-table checks
QUERIES["primary_key_violations"] = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, {k} AS key_value, count(*)::BIGINT AS rows FROM {t} GROUP BY {k} "
    f"HAVING {k} IS NULL OR count(*) > 1"
    for t, k in (("dim_departments", "id_department"), ("dim_jobs", "id_job"), ("fact_hired_employees", "id_employee")))
_RULES = [("dim_departments", "id_department", ["id_department", "department", "created_timestamp"], "department"),
          ("dim_jobs", "id_job", ["id_job", "job", "created_timestamp"], "job"),
          ("fact_hired_employees", "id_employee",
           ["id_employee", "name", "hire_datetime", "id_department", "id_job", "created_timestamp"], "name")]
QUERIES["column_rule_violations"] = "\nUNION ALL\n".join(
    [f"SELECT '{t}' AS table_name, {k} AS key_value, '{c}' AS column_name, 'required' AS rule FROM {t} "
     f"WHERE {c} IS NULL" for t, k, cols, _ in _RULES for c in cols]
    + [f"SELECT '{t}', {k}, '{lab}', 'too long' FROM {t} WHERE {too_long(lab)}" for t, k, _, lab in _RULES])
QUERIES["foreign_key_violations"] = """
SELECT id_employee, 'department' AS parent, id_department AS parent_id FROM fact_hired_employees f
WHERE NOT EXISTS (SELECT 1 FROM dim_departments d WHERE d.id_department = f.id_department)
UNION ALL
SELECT id_employee, 'job', id_job FROM fact_hired_employees f
WHERE NOT EXISTS (SELECT 1 FROM dim_jobs j WHERE j.id_job = f.id_job)"""
QUERIES["hires_in_order"] = """
SELECT row_number() OVER (ORDER BY hire_datetime NULLS FIRST, id_employee NULLS FIRST, name NULLS FIRST,
                                   id_department NULLS FIRST, id_job NULLS FIRST)::BIGINT AS line_no,
       hire_datetime, id_employee, name, id_department, id_job FROM fact_hired_employees"""
QUERIES["restricted_delete_violations"] = "WITH " + DEP_REASONED + "," + JOB_REASONED + """
SELECT 'departments' AS feed, d.id_department AS id, d.department AS label, count(*)::BIGINT AS referencing_hires
FROM dim_departments d JOIN fact_hired_employees f ON f.id_department = d.id_department
WHERE d.id_department NOT IN (SELECT id FROM dep_source) GROUP BY d.id_department, d.department
UNION ALL
SELECT 'jobs', j.id_job, j.job, count(*)::BIGINT
FROM dim_jobs j JOIN fact_hired_employees f ON f.id_job = j.id_job
WHERE j.id_job NOT IN (SELECT id FROM job_source) GROUP BY j.id_job, j.job"""
QUERIES["unreferenced_dimension_rows"] = """
SELECT 'departments' AS feed, id_department AS id, department AS label FROM dim_departments d
WHERE NOT EXISTS (SELECT 1 FROM fact_hired_employees f WHERE f.id_department = d.id_department)
UNION ALL
SELECT 'jobs', id_job, job FROM dim_jobs j WHERE NOT EXISTS (SELECT 1 FROM fact_hired_employees f WHERE f.id_job = j.id_job)"""
QUERIES["duplicate_dimension_labels"] = """
SELECT 'departments' AS feed, department AS label, list_sort(list(id_department)) AS ids FROM dim_departments
GROUP BY department HAVING count(*) >= 2
UNION ALL
SELECT 'jobs', job, list_sort(list(id_job)) FROM dim_jobs GROUP BY job HAVING count(*) >= 2"""

# -- reports
QUERIES["hired_by_quarter"] = quarterly("fact_hired_employees", "dim_departments", "dim_jobs")
QUERIES["hired_by_quarter_all_years"] = """
SELECT year(f.hire_datetime)::INTEGER AS year, d.department, j.job,
       count(*) FILTER (WHERE quarter(f.hire_datetime) = 1)::BIGINT AS q1,
       count(*) FILTER (WHERE quarter(f.hire_datetime) = 2)::BIGINT AS q2,
       count(*) FILTER (WHERE quarter(f.hire_datetime) = 3)::BIGINT AS q3,
       count(*) FILTER (WHERE quarter(f.hire_datetime) = 4)::BIGINT AS q4
FROM fact_hired_employees f JOIN dim_departments d ON f.id_department = d.id_department
JOIN dim_jobs j ON f.id_job = j.id_job
GROUP BY year(f.hire_datetime), d.department, j.job"""
QUERIES["hired_by_quarter_by_department"] = f"""
SELECT department, sum(q1)::BIGINT AS q1, sum(q2)::BIGINT AS q2, sum(q3)::BIGINT AS q3, sum(q4)::BIGINT AS q4
FROM ({quarterly("fact_hired_employees", "dim_departments", "dim_jobs")}) GROUP BY department"""
QUERIES["hires_in_year"] = f"""
SELECT * FROM fact_hired_employees WHERE hire_datetime >= {YEAR_START} AND hire_datetime < {YEAR_END}"""
QUERIES["hires_enriched"] = """
SELECT f.id_employee, f.name, f.hire_datetime, f.id_department, d.department, f.id_job, j.job
FROM fact_hired_employees f JOIN dim_departments d ON f.id_department = d.id_department
JOIN dim_jobs j ON f.id_job = j.id_job"""
QUERIES["hires_per_department"] = "WITH " + DEPT_COUNTS_2021 + "\nSELECT * FROM dept_counts"
QUERIES["mean_hires_per_department"] = "WITH " + DEPT_COUNTS_2021 + """
SELECT count(*)::BIGINT AS departments, coalesce(sum(hired), 0)::BIGINT AS total_hired,
       avg(hired)::DOUBLE AS mean_hired FROM dept_counts"""
QUERIES["departments_above_mean"] = "WITH " + DEPT_COUNTS_2021 + """
SELECT * FROM dept_counts WHERE hired > (SELECT avg(hired) FROM dept_counts)"""
QUERIES["jobs_above_mean"] = f"""
WITH c AS (SELECT j.id_job AS id, j.job, count(*)::BIGINT AS hired
           FROM fact_hired_employees f JOIN dim_jobs j ON f.id_job = j.id_job
           WHERE f.hire_datetime >= {YEAR_START} AND f.hire_datetime < {YEAR_END} GROUP BY j.id_job, j.job)
SELECT * FROM c WHERE hired > (SELECT avg(hired) FROM c)"""
QUERIES["hires_per_department_year"] = """
SELECT d.id_department AS id, d.department, year(f.hire_datetime)::INTEGER AS year, count(*)::BIGINT AS hired
FROM fact_hired_employees f JOIN dim_departments d ON f.id_department = d.id_department
GROUP BY d.id_department, d.department, year(f.hire_datetime)"""

QUERIES["hired_by_quarter_json"] = f"""
WITH r AS ({quarterly("fact_hired_employees", "dim_departments", "dim_jobs")})
SELECT row_number() OVER (ORDER BY department COLLATE en_us, job COLLATE en_us, department, job)::BIGINT
         AS line_no,
       to_json({{'department': department, 'job': job, 'q1': q1, 'q2': q2, 'q3': q3, 'q4': q4}}) AS json
FROM r"""
QUERIES["departments_above_mean_json"] = "WITH " + DEPT_COUNTS_2021 + """
SELECT row_number() OVER (ORDER BY hired DESC, id)::BIGINT AS line_no,
       to_json({'id': id, 'department': department, 'hired': hired}) AS json
FROM dept_counts WHERE hired > (SELECT avg(hired) FROM dept_counts)"""

QUERIES["hires_per_job_year"] = """
SELECT j.id_job AS id, j.job, year(f.hire_datetime)::INTEGER AS year, count(*)::BIGINT AS hired
FROM fact_hired_employees f JOIN dim_jobs j ON f.id_job = j.id_job
GROUP BY j.id_job, j.job, year(f.hire_datetime)"""

# -- replays
QUERIES["fact_as_of_delivery"] = ("WITH " + replay(f"delivered_at < {CUTOFF_UTC}") +
                                  "\nSELECT * FROM replayed")
QUERIES["stream_hire_deliveries"] = "WITH " + replay("true") + "\nSELECT * FROM replayed"
QUERIES["rebuild_fact_from_deliveries"] = (
    "WITH " + DEP_ACTIONS + "," + JOB_ACTIONS + ","
    + "empty_fact AS (SELECT * FROM fact_hired_employees WHERE false),"
    + replay("true", "dep_refreshed", "job_refreshed", "empty_fact") + "\nSELECT * FROM replayed")
QUERIES["streaming_rejects"] = QUERIES["hire_rejects"]
QUERIES["streaming_hired_by_quarter"] = (
    "WITH " + replay("true") + quarterly("replayed", "dim_departments", "dim_jobs"))
QUERIES["full_refresh_run"] = (
    "WITH " + DEP_ACTIONS + "," + JOB_ACTIONS + "," + hire_actions("dep_refreshed", "job_refreshed")
    + quarterly("hire_refreshed", "dep_refreshed", "job_refreshed"))


def oracle_queries() -> dict[str, str]:
    """Job name -> DuckDB SQL over views named after the tables."""
    return dict(QUERIES)
