"""Every batch of change requests writes its tables, and writes them once."""

import os

import pytest

from tillroll import jobs
from tillroll.sources.tables import SCHEMAS


@pytest.mark.parametrize("batch", sorted(jobs.CHANGE_BATCHES))
def test_batch_publishes_its_tables(spark, sf0001, workdir, batch):
    out = os.path.join(workdir, batch)
    written = jobs.apply_changes(spark, batch, sf0001, out)
    assert jobs.apply_changes(spark, batch, sf0001, out) == written
    assert "changes" in written
    for name, path in written.items():
        table = spark.read.parquet(path)
        if name in SCHEMAS:
            assert table.columns == SCHEMAS[name].names
            assert "created_at" not in table.columns or table.where("created_at is null").count() == 0
            assert table.select("id").distinct().count() == table.count() > 0


def test_registered_users_get_accounts_and_refused_ones_a_reason(spark, sf0001, workdir):
    written = jobs.apply_changes(spark, "register-users", sf0001, os.path.join(workdir, "users"))
    users, changes, rejected = (spark.read.parquet(written[name]) for name in ("shop_users", "changes", "rejected"))
    assert changes.join(users, "username", "left_anti").count() == 0
    registers = spark.read.parquet(os.path.join(sf0001, "user_changes.parquet")).where("kind = 'register'")
    judged = changes.select("change_id").union(rejected.select("change_id")).distinct()
    assert judged.count() == registers.select("change_id").distinct().count()
