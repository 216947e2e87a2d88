"""SQL fragments shared by the SQL statements of the results (DuckDB dialect, raw tables as views)."""

# People who count as members of an org: any role but exactly 'super_admin'.
MEMBER = "(u.role IS DISTINCT FROM 'super_admin')"

# Certificates: the earliest passing attempt per person and module (NULL time first, then result id).
CERTS_CTE = """certs AS (
  SELECT user_id, module_id, quiz_result_id, score, issued_at FROM (
    SELECT r.user_id, q.module_id, r.id AS quiz_result_id, r.score, r.submitted_at AS issued_at,
           row_number() OVER (PARTITION BY r.user_id, q.module_id
                              ORDER BY r.submitted_at ASC NULLS FIRST, r.id) AS rn
    FROM quiz_results r JOIN quizzes q ON q.id = r.quiz_id
    WHERE r.passed = 1) x
  WHERE rn = 1)"""

# Text completion time as a UTC timestamp; other text is NULL.
COMPLETED_AT = r"""timezone('UTC', CASE
  WHEN regexp_full_match(completed_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
    THEN try_strptime(completed_at, '%Y-%m-%d %H:%M:%S')
  WHEN regexp_full_match(completed_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z')
    THEN try_strptime(rtrim(completed_at, 'Z'), ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S'])
END)"""
