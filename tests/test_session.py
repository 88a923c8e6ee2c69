"""Test shared directory resolution and scratch data cleanup."""

from types import SimpleNamespace

import pytest
from roadflow.session import (
    new_scratch_path,
    shared_folder,
    stash,
    materialize_result,
    temporary_scratch,
)


def session(master: str, **settings: str) -> SimpleNamespace:
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: next(iter(checkpoint_dirs), None),
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(
        sparkContext=context,
        conf={f"spark.checkpoint.{name}": value for name, value in settings.items()},
    )


def test_shared_folder_uses_configured_checkpoint_dir():
    cluster_session = session("yarn", dir="hdfs:///shared/")
    assert shared_folder(cluster_session) == "hdfs:///shared"
    assert new_scratch_path(cluster_session).startswith("hdfs:///shared/")
    assert new_scratch_path(cluster_session) != new_scratch_path(cluster_session)


@pytest.mark.parametrize(
    "master", ["yarn", "k8s://cluster.example", "local-cluster[2,1,1024]"]
)
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session(master))


def test_local_session_reuses_temp_dir():
    local_session = session("local[8]")
    assert shared_folder(local_session) == shared_folder(local_session)


def test_temporary_scratch_deletes_only_its_own_dirs_on_error(spark, shared):
    (shared / "foreign").mkdir()
    existing_df = stash(spark.range(3))
    dirs_before = set(shared.iterdir())
    with pytest.raises(ZeroDivisionError), temporary_scratch(spark):
        new_scratch_path(spark)
        assert stash(existing_df).count() == 3
        assert len(set(shared.iterdir()) - dirs_before) == 1
        raise ZeroDivisionError
    assert set(shared.iterdir()) == dirs_before
    assert existing_df.count() == 3


def test_materialize_result_keeps_only_final_output_until_scope_exits(spark, shared):
    with temporary_scratch(spark):
        result = materialize_result(
            spark, lambda: stash(stash(spark.range(5)).filter("id > 1"))
        )
        assert len(list(shared.iterdir())) == 1
        assert sorted(row.id for row in result.collect()) == [2, 3, 4]
    assert not list(shared.iterdir())
