"""Where the test tables lie: ``TEST_DATA_DIR`` holds ``sf0.001``, ``sf0.01`` and ``sf0.1``."""

from __future__ import annotations

import os


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)
