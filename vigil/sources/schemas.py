"""Declared schemas of the platform's tables and request log.

``RAW`` is the shape of an export on storage (JSON columns and some timestamps as
text). ``TYPED`` is what the jobs work on after decoding. ``DEFAULTS`` fills a
column that an export lacks entirely, as the platform's table definitions do.
"""

from __future__ import annotations

from pyspark.sql import types as T

_RAW_DDL = {
    "organizations": "id string, name string, plan string, status string, industry string, size int, "
    "created_at timestamp",
    "users": "id string, org_id string, name string, email string, password_hash string, role string, "
    "department string, avatar string, risk_score int, last_active timestamp, created_at timestamp",
    "training_modules": "id string, title string, description string, category string, duration string, "
    "difficulty string, lessons int, rating double, status string, created_by string, created_at timestamp",
    "lessons": "id string, module_id string, title string, content string, video_url string, order_index int, "
    "duration string, created_at timestamp",
    "quizzes": "id string, module_id string, title string, pass_score int, created_at timestamp",
    "quiz_questions": "id string, quiz_id string, question string, options string, answer_index int, order_index int",
    "org_module_assignments": "id string, org_id string, module_id string, assigned_by string, due_date string, "
    "assigned_at timestamp",
    "user_module_progress": "id string, user_id string, module_id string, progress int, completed int, "
    "started_at timestamp, completed_at string",
    "quiz_results": "id string, user_id string, quiz_id string, score int, passed int, answers string, "
    "submitted_at timestamp",
    "simulations": "id string, org_id string, name string, type string, status string, template string, "
    "target_dept string, created_by string, launched_at timestamp, created_at timestamp",
    "simulation_events": "id string, sim_id string, user_id string, event_type string, metadata string, "
    "occurred_at timestamp",
    "api_requests": "seq bigint, received_at timestamp, ts timestamp, kind string, actor_id string, user_id string, "
    "sim_id string, event_type string, module_id string, progress int, payload string",
    "admin_requests": "seq bigint, ts timestamp, kind string, actor_id string, target_id string, module_id string, "
    "name string, email string, role string, department string, plan string, status string, industry string, "
    "description string, category string, difficulty string, duration string, content string, video_url string, "
    "order_index int, type string, template string, risk string, search string",
}

_SIMPLE = {"string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(), "double": T.DoubleType(),
           "timestamp": T.TimestampType()}


def _struct(ddl: str) -> T.StructType:
    fields = []
    for part in ddl.split(","):
        name, kind = part.split()
        fields.append(T.StructField(name, _SIMPLE[kind], True))
    return T.StructType(fields)


RAW: dict[str, T.StructType] = {name: _struct(ddl) for name, ddl in _RAW_DDL.items()}

# the platform's own twelve tables, catalog tables first, request log last
TABLES = tuple(name for name in _RAW_DDL if name != "admin_requests")

# Columns that are decoded on load, with their typed Spark type.
DECODED: dict[tuple[str, str], T.DataType] = {
    ("user_module_progress", "completed_at"): T.TimestampType(),
    ("quiz_questions", "options"): T.ArrayType(T.StringType()),
    ("quiz_results", "answers"): T.MapType(T.StringType(), T.StringType()),
}

# JSON text columns that stay text but are checked on load.
JSON_TEXT = {("simulation_events", "metadata"), ("api_requests", "payload")}

# Columns never carried past the load.
DROPPED = {("users", "password_hash")}

# Column defaults from the platform's table definitions; used when an export
# lacks the column. Timestamps default to the job's as-of time.
DEFAULTS: dict[tuple[str, str], object] = {
    ("organizations", "plan"): "Starter",
    ("organizations", "status"): "active",
    ("organizations", "size"): 0,
    ("users", "role"): "employee",
    ("users", "risk_score"): 50,
    ("training_modules", "difficulty"): "Beginner",
    ("training_modules", "lessons"): 0,
    ("training_modules", "rating"): 0.0,
    ("training_modules", "status"): "published",
    ("lessons", "order_index"): 0,
    ("quizzes", "pass_score"): 70,
    ("quiz_questions", "order_index"): 0,
    ("user_module_progress", "progress"): 0,
    ("user_module_progress", "completed"): 0,
    ("simulations", "type"): "Phishing",
    ("simulations", "status"): "draft",
}
AS_OF_DEFAULTS = {
    ("organizations", "created_at"),
    ("users", "created_at"),
    ("training_modules", "created_at"),
    ("lessons", "created_at"),
    ("quizzes", "created_at"),
    ("user_module_progress", "started_at"),
    ("quiz_results", "submitted_at"),
    ("simulations", "created_at"),
    ("simulation_events", "occurred_at"),
    ("org_module_assignments", "assigned_at"),
}


def typed_schema(name: str) -> T.StructType:
    """Schema of a table after decoding."""
    fields = []
    for f in RAW[name].fields:
        if (name, f.name) in DROPPED:
            continue
        fields.append(T.StructField(f.name, DECODED.get((name, f.name), f.dataType), True))
    return T.StructType(fields)


TYPED: dict[str, T.StructType] = {name: typed_schema(name) for name in RAW}
