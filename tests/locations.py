"""Where the test tables lie."""

import os

import pytest


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR (no default)."""
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    """A folder of test tables under TEST_DATA_DIR. The small copy with nulls, repeated
    rows and repeated keys ('odd') is used where present; tests that need it are
    skipped, with that reason, where it is not."""
    path = os.path.join(data_root(), name)
    if not os.path.isdir(path):
        pytest.skip(f"no {name} tables under TEST_DATA_DIR")
    return path
