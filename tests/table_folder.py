"""Where the tests' tables lie."""

import os


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]
