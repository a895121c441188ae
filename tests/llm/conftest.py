import hashlib

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Builds documents with a further column whose name clashes with a working name."""
    def build(texts, ids=None):
        ids = ids if ids is not None else list(range(len(texts)))
        rows = [(i, t, "en", "row", 1) for i, t in zip(ids, texts)]
        return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, row string, digest int")
    return build


@pytest.fixture(scope="session")
def sha():
    return lambda text: hashlib.sha256(text.encode()).hexdigest()
