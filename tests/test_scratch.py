from pathlib import Path
from types import SimpleNamespace

import pytest

from shopstream.scratch import materialize, get_shared_folder, staged


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files
    assert all(spark.conf.get("spark.checkpoint.dir") in file for file in files)


def test_staged_table_cleans_up_only_its_own_directory(spark):
    materialized = materialize(spark.range(3))
    paths_before = set(Path(get_shared_folder(spark)).iterdir())
    with staged(spark, materialized) as staged_df:
        assert staged_df.count() == 3
        assert set(Path(get_shared_folder(spark)).iterdir()) > paths_before
    assert set(Path(get_shared_folder(spark)).iterdir()) == paths_before
    assert materialized.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(fake_spark)
