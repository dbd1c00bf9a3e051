"""Test JDBC reads and writes against Spark's embedded Derby database, using dummy credentials."""

import pytest
from countyweave.operators.frames import create_literal_df
from countyweave.plans.tables import FACT_HOUSING, STAR_TABLES
from countyweave.sources.database import SETTING_PREFIX, Database
from tests.support import assert_same_rows, get_physical_plan, collect_rows


@pytest.fixture
def database(spark, conf, tmp_path) -> Database:
    url = f"jdbc:derby:{tmp_path}/db;create=true"
    settings = {"url": url, "user": "tester", "password": "made-up", "connections": 3}
    conf({SETTING_PREFIX + name: value for name, value in settings.items()})
    return Database.from_config(spark)


def test_rows_round_trip_through_replace_append_and_partitioned_read(spark, database):
    rows = [
        ("00059", 0.1),
        ("00059", 0.1),
        (None, -1e300),
        ("9" * 400, None),
        ("é ", 2.5),
    ]
    database.replace("kept", spark.range(3))
    database.replace(
        "kept", create_literal_df(spark, rows[:3], "code string, value double")
    )
    database.append(
        "kept",
        create_literal_df(
            spark, [row[::-1] for row in rows[3:]], "value double, code string"
        ),
    )
    stored_df = database.read("kept", "value", [2.5, 0.1, 0.1])
    assert stored_df.rdd.getNumPartitions() == 3
    assert_same_rows(stored_df, rows)
    assert collect_rows(
        database.query('SELECT count(*) AS n FROM kept WHERE "value" > 0')
    ) == [(3,)]
    assert "made-up" not in repr(database) + get_physical_plan(stored_df)


def test_replace_rewrites_table_when_task_retry_duplicates_rows(
    spark, database, monkeypatch
):
    original_write, attempts = Database._write, []

    def duplicate_first_write(self, table, df, *options):
        original_write(self, table, df if attempts else df.union(df), *options)
        attempts.append(table)

    monkeypatch.setattr(Database, "_write", duplicate_first_write)
    database.replace("kept", spark.range(3))
    assert_same_rows(database.read("kept"), [(0,), (1,), (2,)])
