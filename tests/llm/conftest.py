import os

import pytest


@pytest.fixture(scope="session")
def table(spark, data_root):
    """Reads a stored table, by default of the folder with odd rows."""
    return lambda name, folder="odd": spark.read.parquet(os.path.join(data_root, folder, f"{name}.parquet"))
