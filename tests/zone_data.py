"""Where the test tables lie."""

from __future__ import annotations

import os


def data_dir(scale: str) -> str:
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, scale)
