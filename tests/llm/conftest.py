from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def corpus_dir(data_root: Path) -> str:
    return str(data_root / "sf0.001")
