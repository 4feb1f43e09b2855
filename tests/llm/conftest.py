import os

import pytest


def pytest_collection_modifyitems(items):
    """Run shuffle file loss tests last: Spark then marks the only executor as lost, and large results go missing."""
    items.sort(key=lambda item: "lost_shuffle_files" in item.name)


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "Set TOKENIZER_DIR to the folder that holds the tokenizer files",
            pytrace=False,
        )
    return os.environ["TOKENIZER_DIR"]
