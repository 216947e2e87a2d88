"""Catalog parameters, last-active moves and committed change versions."""

from __future__ import annotations

import os
import uuid

from tests.build import  ts
from vigil.session import durable_root


def test_sizing_for_large_inputs():
    from vigil.session import sizing_conf
    conf = sizing_conf(100 * 2 ** 40, cores=8000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 409600
    assert sizing_conf(1, cores=8)["spark.sql.shuffle.partitions"] == "16"


def test_loader_defaults_and_schema_check(spark):
    import pytest as _pytest
    from vigil.sources import SchemaMismatch, load_table
    folder = os.path.join(durable_root(spark), "vigil-load-tests", uuid.uuid4().hex)
    # an export missing role, risk_score and the timestamps; made up for the test
    spark.createDataFrame([("u1", "o1", "Ann", "ann@example.org", "x")],
                          "id string, org_id string, name string, email string, password_hash string") \
        .write.parquet(f"{folder}/users.parquet")
    users = load_table(spark, folder, "users", as_of="2026-12-01 00:00:00")
    row = users.collect()[0]
    assert "password_hash" not in users.columns
    assert (row.role, row.risk_score, row.created_at) == ("employee", 50, ts("2026-12-01 00:00:00"))
    # an export with progress stored as text cannot be read as the declared integer
    spark.createDataFrame([("p1", "u1", "m1", "50%")], "id string, user_id string, module_id string, progress string") \
        .write.parquet(f"{folder}/user_module_progress.parquet")
    with _pytest.raises(SchemaMismatch):
        load_table(spark, folder, "user_module_progress")
    # a wider stored type is accepted
    spark.createDataFrame([("q1", "m1", "Q", 70)], "id string, module_id string, title string, pass_score short") \
        .write.parquet(f"{folder}/quizzes.parquet")
    assert load_table(spark, folder, "quizzes").collect()[0].pass_score == 70
