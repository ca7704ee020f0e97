from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from hourbook.sources import catalog
from hourbook.sources.files import SharedPath
from hourbook.sources.scratch import materialize, get_shared_folder, short_lived_tables
from hourbook.sources.tables import STORED_TABLES
from tests.support import at, collect_sorted_column, values


def assert_same_tables(left, right):
    for table in STORED_TABLES:
        assert values(left.by_table()[table]) == values(right.by_table()[table])


def test_short_lived_tables_deletes_only_tables_created_in_scope(spark):
    retained_df = materialize(spark.range(2))
    with short_lived_tables(spark):
        temp_file = Path(urlparse(materialize(spark.range(1)).inputFiles()[0]).path)
        assert temp_file.exists()
    assert not temp_file.exists()
    assert collect_sorted_column(retained_df, "id") == [0, 1]


def test_discard_temporary_preserves_preexisting_directory(spark, tmp_path):
    existing_path = SharedPath(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        existing_path.make_temporary()
    existing_path.discard_temporary()
    assert tmp_path.exists()


def test_get_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
