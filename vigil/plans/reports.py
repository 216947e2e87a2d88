"""Report jobs: platform, tenant, department, module and campaign figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil.operators import rankings as K
from vigil.operators import reports as R
from vigil.plans.sql_common import CERTS_CTE, MEMBER
from vigil.sources import TableSet


def platform_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Platform headline numbers in one row."""
    t = TableSet(spark, folder)
    return R.platform_overview(t.organizations, t.users, t.user_module_progress, t.quiz_results, t.quizzes)


PLATFORM_OVERVIEW_SQL = f"""
WITH {CERTS_CTE},
mem AS (SELECT u.* FROM users u WHERE {MEMBER} AND u.org_id IN (SELECT id FROM organizations)),
per AS (
  SELECT m.id, m.risk_score,
    (SELECT count(*) FROM user_module_progress p WHERE p.user_id = m.id AND p.completed = 1) AS c,
    (SELECT count(*) FROM certs k WHERE k.user_id = m.id) AS k
  FROM mem m)
SELECT (SELECT count(*) FROM organizations)::BIGINT AS total_orgs,
  count(*)::BIGINT AS total_users,
  count(*) FILTER (WHERE risk_score < 40)::BIGINT AS critical_users,
  round(sum(CASE WHEN risk_score IS NOT NULL THEN risk_score * greatest(1, c) * greatest(1, k) END)::DOUBLE
        / sum(CASE WHEN risk_score IS NOT NULL THEN greatest(1, c) * greatest(1, k) END), 1) AS platform_avg_score,
  coalesce(sum(c), 0)::BIGINT AS total_completions,
  coalesce(sum(k), 0)::BIGINT AS total_certs
FROM per
"""


def org_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Tenants ranked by weighted member score."""
    t = TableSet(spark, folder)
    return R.org_leaderboard(t.organizations, t.users, t.user_module_progress)


ORG_LEADERBOARD_SQL = f"""
WITH per AS (
  SELECT u.id, u.org_id, u.risk_score,
    (SELECT count(*) FROM user_module_progress p WHERE p.user_id = u.id) AS rows_,
    (SELECT count(*) FROM user_module_progress p WHERE p.user_id = u.id AND p.completed = 1) AS c
  FROM users u WHERE {MEMBER} AND u.org_id IS NOT NULL)
SELECT o.id, o.name, o.plan, count(per.id)::BIGINT AS users,
  CAST(round(sum(CASE WHEN per.risk_score IS NOT NULL THEN per.risk_score * greatest(1, per.rows_) END)::DOUBLE
       / sum(CASE WHEN per.risk_score IS NOT NULL THEN greatest(1, per.rows_) END)) AS INTEGER) AS score,
  coalesce(sum(per.c), 0)::BIGINT AS completions
FROM organizations o LEFT JOIN per ON per.org_id = o.id
GROUP BY o.id, o.name, o.plan
ORDER BY score DESC NULLS LAST, o.id
"""


def module_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Per module: learners enrolled and completed, mean attempt score."""
    t = TableSet(spark, folder)
    return R.module_popularity(t.training_modules, t.user_module_progress, t.quizzes, t.quiz_results)


MODULE_POPULARITY_SQL = """
SELECT m.id AS module_id, m.title, m.category,
  (SELECT count(DISTINCT p.user_id) FROM user_module_progress p WHERE p.module_id = m.id)::BIGINT AS enrolled,
  (SELECT count(DISTINCT p.user_id) FROM user_module_progress p
    WHERE p.module_id = m.id AND p.completed = 1)::BIGINT AS completed,
  CAST(round((SELECT avg(r.score) FROM quiz_results r JOIN quizzes q ON q.id = r.quiz_id
              WHERE q.module_id = m.id)) AS INTEGER) AS avg_quiz_score
FROM training_modules m
ORDER BY enrolled DESC, module_id
"""


def platform_click_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Campaign count, click events and the platform-wide click rate."""
    t = TableSet(spark, folder)
    return R.platform_click_rate(t.simulations, t.simulation_events)


PLATFORM_CLICK_RATE_SQL = """
WITH e AS (SELECT * FROM simulation_events WHERE sim_id IN (SELECT id FROM simulations))
SELECT (SELECT count(*) FROM simulations)::BIGINT AS campaigns,
  (SELECT count(*) FROM e WHERE event_type = 'clicked')::BIGINT AS total_clicks,
  round(100.0 * (SELECT count(DISTINCT user_id) FROM e WHERE event_type = 'clicked')
        / nullif((SELECT count(DISTINCT user_id) FROM e WHERE event_type = 'sent'), 0), 1)::DOUBLE AS avg_click_rate
"""


def org_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Per tenant: members, weighted score, bands, completions, certificates."""
    t = TableSet(spark, folder)
    return R.org_overview(t.organizations, t.users, t.user_module_progress, t.quiz_results, t.quizzes)


ORG_OVERVIEW_SQL = f"""
WITH {CERTS_CTE},
per AS (
  SELECT u.id, u.org_id, u.risk_score,
    (SELECT count(*) FROM user_module_progress p WHERE p.user_id = u.id AND p.completed = 1) AS c,
    (SELECT count(*) FROM certs k WHERE k.user_id = u.id) AS k
  FROM users u WHERE {MEMBER} AND u.org_id IS NOT NULL)
SELECT o.id AS org_id, count(per.id)::BIGINT AS total_employees,
  CAST(round(sum(CASE WHEN per.risk_score IS NOT NULL
                      THEN per.risk_score * greatest(1, per.c) * greatest(1, per.k) END)::DOUBLE
       / sum(CASE WHEN per.risk_score IS NOT NULL THEN greatest(1, per.c) * greatest(1, per.k) END)) AS INTEGER)
    AS avg_score,
  count(*) FILTER (WHERE per.risk_score < 40)::BIGINT AS critical_count,
  count(*) FILTER (WHERE per.risk_score >= 80)::BIGINT AS safe_count,
  coalesce(sum(per.c), 0)::BIGINT AS completions,
  coalesce(sum(per.k), 0)::BIGINT AS certs_issued
FROM organizations o LEFT JOIN per ON per.org_id = o.id
GROUP BY o.id
"""


def dept_risk_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Per tenant and department: members, mean score, critical and safe counts."""
    return R.dept_risk_bands(TableSet(spark, folder).users)


DEPT_RISK_BANDS_SQL = f"""
SELECT u.org_id, u.department, count(*)::BIGINT AS count, CAST(round(avg(u.risk_score)) AS INTEGER) AS avg_score,
  count(*) FILTER (WHERE u.risk_score < 40)::BIGINT AS critical,
  count(*) FILTER (WHERE u.risk_score >= 80)::BIGINT AS safe
FROM users u WHERE {MEMBER} AND u.org_id IS NOT NULL AND u.department IS NOT NULL
GROUP BY u.org_id, u.department
ORDER BY u.org_id, avg_score DESC NULLS LAST, u.department
"""


def dept_at_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Per tenant and department: members, mean score and members below 50."""
    return R.dept_at_risk(TableSet(spark, folder).users)


DEPT_AT_RISK_SQL = f"""
SELECT u.org_id, u.department, count(*)::BIGINT AS count, CAST(round(avg(u.risk_score)) AS INTEGER) AS avg_score,
  count(*) FILTER (WHERE u.risk_score < 50)::BIGINT AS at_risk
FROM users u WHERE {MEMBER} AND u.org_id IS NOT NULL AND u.department IS NOT NULL
GROUP BY u.org_id, u.department
"""


def module_completion(spark: SparkSession, folder: str) -> DataFrame:
    """Per tenant and assigned module, among employees: headcount, completions, mean score."""
    t = TableSet(spark, folder)
    return R.module_completion(t.org_module_assignments, t.training_modules, t.users, t.user_module_progress,
                               t.quizzes, t.quiz_results)


MODULE_COMPLETION_SQL = """
WITH emp AS (SELECT * FROM users WHERE role = 'employee' AND org_id IS NOT NULL)
SELECT a.org_id, a.module_id, m.title, m.category,
  (SELECT count(*) FROM emp e WHERE e.org_id = a.org_id)::BIGINT AS assigned,
  (SELECT count(DISTINCT e.id) FROM emp e JOIN user_module_progress p ON p.user_id = e.id
    WHERE e.org_id = a.org_id AND p.module_id = a.module_id AND p.completed = 1)::BIGINT AS completed,
  CAST(round((SELECT avg(r.score) FROM emp e JOIN quiz_results r ON r.user_id = e.id
              JOIN quizzes q ON q.id = r.quiz_id
              WHERE e.org_id = a.org_id AND q.module_id = a.module_id)) AS INTEGER) AS avg_score
FROM org_module_assignments a JOIN training_modules m ON m.id = a.module_id
WHERE EXISTS (SELECT 1 FROM emp e WHERE e.org_id = a.org_id)
"""


def category_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per tenant and category: mean attempt score and attempts."""
    t = TableSet(spark, folder)
    return R.category_scores(t.quiz_results, t.quizzes, t.training_modules, t.users)


CATEGORY_SCORES_SQL = """
SELECT u.org_id, m.category, CAST(round(avg(r.score)) AS INTEGER) AS avg_score, count(*)::BIGINT AS attempts
FROM quiz_results r JOIN users u ON u.id = r.user_id JOIN quizzes q ON q.id = r.quiz_id
JOIN training_modules m ON m.id = q.module_id
WHERE u.org_id IS NOT NULL
GROUP BY u.org_id, m.category
"""


def org_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Tenant list with member count and plain mean score, newest first."""
    t = TableSet(spark, folder)
    return R.org_summary(t.organizations, t.users)


ORG_SUMMARY_SQL = f"""
SELECT o.id, o.name, o.plan, o.status, o.industry, o.size, o.created_at,
  count(u.id)::BIGINT AS employee_count, CAST(round(avg(u.risk_score)) AS INTEGER) AS avg_risk_score
FROM organizations o LEFT JOIN users u ON u.org_id = o.id AND {MEMBER}
GROUP BY ALL
ORDER BY o.created_at DESC, o.id
"""


def org_detail_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per tenant detail statistics."""
    t = TableSet(spark, folder)
    return R.org_detail_stats(t.organizations, t.users, t.user_module_progress, t.org_module_assignments)


ORG_DETAIL_STATS_SQL = f"""
WITH per AS (
  SELECT u.id, u.org_id, u.risk_score,
    (SELECT count(*) FROM user_module_progress p WHERE p.user_id = u.id AND p.completed = 1) AS c
  FROM users u WHERE {MEMBER} AND u.org_id IS NOT NULL),
asg AS (SELECT org_id, count(DISTINCT module_id) AS n FROM org_module_assignments GROUP BY org_id)
SELECT o.id, o.name, o.plan, o.status, o.industry, o.size, o.created_at,
  count(per.id)::BIGINT AS total_users,
  count(*) FILTER (WHERE per.risk_score < 40)::BIGINT AS critical_users,
  count(*) FILTER (WHERE per.risk_score >= 80)::BIGINT AS safe_users,
  CAST(round(sum(CASE WHEN per.risk_score IS NOT NULL THEN per.risk_score * greatest(1, per.c) END)::DOUBLE
       / sum(CASE WHEN per.risk_score IS NOT NULL THEN greatest(1, per.c) END)) AS INTEGER) AS avg_risk_score,
  coalesce(sum(per.c), 0)::BIGINT AS total_completions,
  CASE WHEN count(per.id) > 0 THEN coalesce(max(asg.n), 0) ELSE 0 END::BIGINT AS assigned_modules
FROM organizations o LEFT JOIN per ON per.org_id = o.id LEFT JOIN asg ON asg.org_id = o.id
GROUP BY o.id, o.name, o.plan, o.status, o.industry, o.size, o.created_at
"""


def module_enrollment(spark: SparkSession, folder: str) -> DataFrame:
    """Per tenant and assigned module: completions among all its people, and its headcount."""
    t = TableSet(spark, folder)
    return R.module_enrollment(t.org_module_assignments, t.training_modules, t.users, t.user_module_progress)


MODULE_ENROLLMENT_SQL = """
SELECT a.org_id, a.module_id, m.title, m.category,
  (SELECT count(DISTINCT u.id) FROM users u JOIN user_module_progress p ON p.user_id = u.id
    WHERE u.org_id = a.org_id AND p.module_id = a.module_id AND p.completed = 1)::BIGINT AS completed,
  (SELECT count(*) FROM users u WHERE u.org_id = a.org_id)::BIGINT AS enrolled
FROM org_module_assignments a JOIN training_modules m ON m.id = a.module_id
WHERE EXISTS (SELECT 1 FROM users u WHERE u.org_id = a.org_id)
"""


def campaign_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Every campaign with creator name and distinct users per funnel stage."""
    t = TableSet(spark, folder)
    return R.campaign_funnel(t.simulations, t.users, t.simulation_events)


CAMPAIGN_FUNNEL_SQL = """
SELECT s.id, s.org_id, s.name, s.type, s.status, s.template, s.target_dept, s.created_by, s.launched_at,
  s.created_at, (SELECT u.name FROM users u WHERE u.id = s.created_by) AS created_by_name,
  count(DISTINCT e.user_id) FILTER (WHERE e.event_type = 'sent')::BIGINT AS sent,
  count(DISTINCT e.user_id) FILTER (WHERE e.event_type = 'opened')::BIGINT AS opened,
  count(DISTINCT e.user_id) FILTER (WHERE e.event_type = 'clicked')::BIGINT AS clicked,
  count(DISTINCT e.user_id) FILTER (WHERE e.event_type = 'submitted')::BIGINT AS submitted
FROM simulations s LEFT JOIN simulation_events e ON e.sim_id = s.id
GROUP BY ALL
ORDER BY s.created_at DESC, s.id
"""


def campaign_user_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Per campaign and known person: contact details and stage flags."""
    t = TableSet(spark, folder)
    return R.campaign_user_flags(t.simulation_events, t.users)


CAMPAIGN_USER_FLAGS_SQL = """
SELECT e.sim_id, e.user_id, u.name, u.email, u.department, u.avatar,
  max(CASE WHEN e.event_type = 'sent' THEN 1 ELSE 0 END)::INTEGER AS sent,
  max(CASE WHEN e.event_type = 'opened' THEN 1 ELSE 0 END)::INTEGER AS opened,
  max(CASE WHEN e.event_type = 'clicked' THEN 1 ELSE 0 END)::INTEGER AS clicked,
  max(CASE WHEN e.event_type = 'submitted' THEN 1 ELSE 0 END)::INTEGER AS submitted
FROM simulation_events e JOIN users u ON u.id = e.user_id
GROUP BY ALL
ORDER BY e.sim_id, u.department NULLS FIRST, u.name NULLS FIRST, e.user_id
"""


def campaign_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Event rows per campaign, event type and UTC hour of day."""
    return R.campaign_hourly(TableSet(spark, folder).simulation_events)


CAMPAIGN_HOURLY_SQL = """
SELECT sim_id, event_type, strftime(occurred_at AT TIME ZONE 'UTC', '%H') AS hour, count(*)::BIGINT AS count
FROM simulation_events
GROUP BY ALL
ORDER BY sim_id, hour NULLS FIRST, event_type
"""


def top_risk_employees(spark: SparkSession, folder: str) -> DataFrame:
    """Per tenant, the five lowest-scoring employees."""
    return K.top_risk_employees(TableSet(spark, folder).users, 5)


TOP_RISK_EMPLOYEES_SQL = """
SELECT org_id, rank::INTEGER AS rank, id, name, email, department, risk_score, avatar, last_active FROM (
  SELECT *, row_number() OVER (PARTITION BY org_id ORDER BY risk_score ASC NULLS FIRST, id) AS rank
  FROM users WHERE role = 'employee' AND org_id IS NOT NULL) x
WHERE rank <= 5
"""


def risk_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per tenant, mean current score by sign-up month, latest six months."""
    return K.risk_trend(TableSet(spark, folder).users, 6)


RISK_TREND_SQL = f"""
WITH m AS (
  SELECT u.org_id, strftime(u.created_at AT TIME ZONE 'UTC', '%Y-%m') AS month, avg(u.risk_score) AS mean
  FROM users u WHERE {MEMBER} AND u.org_id IS NOT NULL GROUP BY ALL)
SELECT org_id, month, CAST(round(mean) AS INTEGER) AS avg_score FROM (
  SELECT *, row_number() OVER (PARTITION BY org_id ORDER BY month DESC) AS n FROM m) x
WHERE n <= 6
ORDER BY org_id, month
"""


def recent_campaign_events(spark: SparkSession, folder: str) -> DataFrame:
    """Per person, the ten latest campaign events."""
    t = TableSet(spark, folder)
    return K.recent_campaign_events(t.simulation_events, t.simulations, 10)


RECENT_CAMPAIGN_EVENTS_SQL = """
SELECT user_id, rank::INTEGER AS rank, event_id, name, type, event_type, occurred_at FROM (
  SELECT e.user_id, e.id AS event_id, s.name, s.type, e.event_type, e.occurred_at,
    row_number() OVER (PARTITION BY e.user_id ORDER BY e.occurred_at DESC NULLS LAST, e.id) AS rank
  FROM simulation_events e JOIN simulations s ON s.id = e.sim_id WHERE e.user_id IS NOT NULL) x
WHERE rank <= 10
"""


def latest_quiz_result(spark: SparkSession, folder: str) -> DataFrame:
    """Per person and quiz, the latest attempt."""
    return K.latest_quiz_result(TableSet(spark, folder).quiz_results)


LATEST_QUIZ_RESULT_SQL = """
SELECT user_id, quiz_id, id AS result_id, score, passed, submitted_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, quiz_id ORDER BY submitted_at DESC NULLS LAST, id DESC) AS n
  FROM quiz_results) x
WHERE n = 1
"""
