from pathlib import Path
from urllib.parse import urlsplit

import pytest

from apexwatch.scratch import (
    materialize,
    materialize_result,
    new_scratch_path,
    scratch_scope,
)
from tests.support import Crash, crash, tuples


@pytest.fixture
def new_tables(spark):
    """Return a function that counts the tables left in the shared scratch directory since the test started."""
    scratch_dir = Path(urlsplit(new_scratch_path(spark, "unused")).path).parent
    existing_paths = set(scratch_dir.glob("*"))
    return lambda: len(set(scratch_dir.glob("*")) - existing_paths)


def test_intermediate_tables_are_deleted_and_result_is_kept_until_scope_exit(
    spark, new_tables
):
    with scratch_scope(spark):
        result_df = materialize_result(
            spark, lambda: materialize(spark.range(4)).filter("id > 1")
        )
        assert (tuples(result_df), new_tables()) == ([(2,), (3,)], 1)
    assert new_tables() == 0


def test_scratch_tables_are_deleted_on_failure(spark, new_tables):
    with pytest.raises(Crash):
        materialize_result(spark, lambda: crash(materialize(spark.range(4))))
    assert new_tables() == 0
