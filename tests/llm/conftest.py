import os
import pathlib

import pytest

# Python workers import the library from here, wherever the tests are started.
os.environ["PYTHONPATH"] = os.pathsep.join([str(pathlib.Path(__file__).parents[2]), os.environ.get("PYTHONPATH", "")])


def pytest_collection_modifyitems(items):
    for item in items:
        if "tokenizer" in item.name or "bpe" in item.name:
            item.add_marker(pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"))
