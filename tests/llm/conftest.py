import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import physical_plan


@pytest.fixture
def without_python(monkeypatch):
    """Fail if a physical plan uses a Python worker, Cartesian product or nested loop join.

    Checks every DataFrame written to Parquet or passed to the returned function.
    """
    original_write = DataFrameWriter.parquet

    def check_plan(df):
        assert not re.search(
            "Python|Pandas|InArrow|Cartesian|NestedLoop", physical_plan(df)
        )
        return df

    def checked_write(writer, path):
        check_plan(writer._df)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", checked_write)
    return check_plan
