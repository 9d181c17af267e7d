"""Where the test tables lie: the folder of the TEST_DATA_DIR environment variable."""

from __future__ import annotations

import os


def table_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
