"""Small corpus tables for the tests; all texts are made up."""

import pytest


@pytest.fixture
def documents(spark):
    """Builds (doc_id, text) with extra columns whose names the jobs use themselves."""

    def build(texts):
        rows = [(i, t, "x", 0.5, 7) for i, t in (texts.items() if isinstance(texts, dict) else enumerate(texts))]
        return spark.createDataFrame(rows, "doc_id bigint, text string, family string, score double, n_words int").repartition(3)

    return build
