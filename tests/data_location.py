import os
from pathlib import Path


def data_root() -> Path:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return Path(os.environ["TEST_DATA_DIR"])
