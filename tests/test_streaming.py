import tempfile

import pytest
from tabwright.sources.tables import is_written, read_table


def test_only_a_missing_path_counts_as_nothing_written(spark, tmp_path):
    assert not is_written(spark, str(tmp_path / "none")) and is_written(spark, str(tmp_path))
    with pytest.raises(Exception):
        is_written(spark, "nosuchscheme://folder/table")
