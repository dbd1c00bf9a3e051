"""Test output tables, keyed tables and the scratch directory."""

from types import SimpleNamespace

import pytest

from countyweave.operators.frames import create_literal_df
from countyweave.session import map_in_parallel
from countyweave.storage import paths
from countyweave.storage.keyed import KeyedTable
from countyweave.storage.partitioned import PartitionedTable
from countyweave.storage.scratch import materialize, scratch_dir, tidies_up
from countyweave.storage.store import TableStore
from tests.support import assert_same_rows

YEARLY_SCHEMA = "year int, value string"


def create_failing_df(spark):
    return spark.range(1).selectExpr(
        "int(id) AS year", "string(raise_error('lost')) AS value"
    )


def test_replace_drops_old_partitions_even_in_dynamic_overwrite_mode(
    spark, conf, tmp_path
):
    conf({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    store = TableStore(spark, str(tmp_path))
    store.replace(
        "t",
        create_literal_df(spark, [(2021, "a"), (2022, "b")], YEARLY_SCHEMA),
        ["year"],
    )
    assert_same_rows(
        store.replace(
            "t", create_literal_df(spark, [(2022, "c")], YEARLY_SCHEMA), ["year"]
        ),
        [(2022, "c")],
    )


def test_replace_year_with_no_matching_rows_clears_partition(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.replace(
        "t",
        create_literal_df(spark, [(2021, "a"), (2022, "b")], YEARLY_SCHEMA),
        ["year"],
    )
    assert_same_rows(
        store.replace_year(
            "t", create_literal_df(spark, [(2021, "c")], YEARLY_SCHEMA), 2022
        ),
        [(2021, "a")],
    )


def test_failed_reload_preserves_partition_and_interrupted_swap_is_completed(
    spark, tmp_path, monkeypatch
):
    store = TableStore(spark, str(tmp_path))
    original_rows = [(0, "a"), (1, "b")]
    store.replace("t", create_literal_df(spark, original_rows, YEARLY_SCHEMA), ["year"])
    with pytest.raises(Exception, match="lost"):
        store.replace_year("t", create_failing_df(spark), 0)
    assert_same_rows(store.read("t", YEARLY_SCHEMA), original_rows)

    def fail_after_rename(*args):
        monkeypatch.undo()
        paths.rename(*args)
        raise InterruptedError

    monkeypatch.setattr(paths, "rename", fail_after_rename)
    with pytest.raises(InterruptedError):
        store.replace_year("t", create_literal_df(spark, [(0, "c")], YEARLY_SCHEMA), 0)
    assert_same_rows(store.read("t", YEARLY_SCHEMA), [(0, "c"), (1, "b")])


def test_partitioned_table_reads_and_compacts_only_affected_partitions(spark, tmp_path):
    schema = "code int, year int, value int"
    expected = {(code, year): 0 for code in range(20) for year in (2021, 2022)}
    initial_df = create_literal_df(spark, [(*key, 0) for key in expected], schema)
    table = PartitionedTable(
        spark, str(tmp_path), initial_df.schema, ["code", "year"], snapshot_every=2
    )
    table.upsert(initial_df)
    for version, key in enumerate(
        [(3, 2022), (3, 2022), (4, 2023), (4, 2023), (3, 2022)], 1
    ):
        batch_df = create_literal_df(spark, [(*key, version)], schema)
        table.upsert(batch_df)
        expected[key] = version
    assert [
        len(list(patch_dir.glob("part=*"))) for patch_dir in tmp_path.glob("*-patch")
    ] == [1, 1]
    assert_same_rows(table.read(), [(*key, value) for key, value in expected.items()])
    pruned_df = table.read_near(batch_df, before=5)
    assert len(pruned_df.inputFiles()) == 1 and (3, 2022, 2) in pruned_df.collect()


def test_job_deletes_its_scratch_tables_unless_referenced_by_result(spark):
    input_df = materialize(spark.range(3), "given")
    scratch_dfs = []

    @tidies_up
    def job():
        scratch_dfs.extend(
            map_in_parallel(
                spark, lambda label: materialize(input_df, label), ["spent", "read"]
            )
        )
        return scratch_dfs[1].filter("id > 0")

    assert job().count() == 2
    assert [
        paths.exists(spark, df.inputFiles()[0]) for df in (input_df, *scratch_dfs)
    ] == [True, False, True]


def test_reading_partially_written_table_raises(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    with pytest.raises(Exception, match="lost"):
        store.replace("t", create_failing_df(spark))
    with pytest.raises(FileNotFoundError):
        store.read("t", YEARLY_SCHEMA)


def test_keyed_table_matches_reference_dict_across_snapshots_and_replays(
    spark, tmp_path
):
    batches = [
        {1: "a", None: "b"},
        {1: None},
        {},
        {2: "c", None: "d"},
        {1: "e"},
        {1: "f", 3: "g"},
        {2: "h"},
    ]
    table = KeyedTable(
        spark,
        str(tmp_path),
        create_literal_df(spark, [], YEARLY_SCHEMA).schema,
        ["year"],
        snapshot_every=3,
    )
    expected = {}
    assert table.read().isEmpty()
    for version, batch in enumerate(batches):
        batch_df = create_literal_df(spark, batch.items(), YEARLY_SCHEMA)
        table.upsert(batch_df)
        table.upsert(batch_df, version)
        assert dict(table.read(before=version).collect()) == expected
        expected |= batch
        assert_same_rows(table.read(), list(expected.items()))
    assert all("0000000006-snapshot" in file for file in table.read().inputFiles())


def test_failed_upsert_leaves_table_unchanged_and_can_be_retried(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        create_literal_df(spark, [], YEARLY_SCHEMA).schema,
        ["year"],
    )
    table.upsert(create_literal_df(spark, [(0, "a")], YEARLY_SCHEMA))
    with pytest.raises(Exception, match="lost"):
        table.upsert(create_failing_df(spark))
    assert_same_rows(table.read(), [(0, "a")])
    table.upsert(create_literal_df(spark, [(0, "b")], YEARLY_SCHEMA))
    assert_same_rows(table.read(), [(0, "b")])


def make_stub_session(spark_conf: dict[str, str]) -> SimpleNamespace:
    return SimpleNamespace(
        conf=spark_conf, sparkContext=SimpleNamespace(getCheckpointDir=lambda: None)
    )


def test_scratch_dir_uses_configured_checkpoint_dir():
    session = make_stub_session(
        {"spark.master": "yarn", "spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert scratch_dir(session, "x").startswith("hdfs:///shared/countyweave/x-")


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_dir(make_stub_session({"spark.master": "yarn"}), "x")


def test_map_in_parallel_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        map_in_parallel(
            spark, lambda size: results.append(1 / spark.range(size).count()), [0, 1, 2]
        )
    assert sorted(results) == [0.5, 1.0]
