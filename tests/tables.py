"""Where the tests find their table folders."""

import os
from pathlib import Path


def data_root() -> Path:
    """Folder holding sf0.001, sf0.01 and sf0.1 (required setting)."""
    value = os.environ.get("TEST_DATA_DIR")
    if not value:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding the sf* table folders")
    return Path(value)


def table_folders(*names: str) -> list[str]:
    """The named table folders that exist under the data root (the copy
    with odd rows is optional)."""
    root = data_root()
    return [n for n in names if (root / n).exists() or n != "odd"]
