import pytest

from finishline.llm import frames
from tests.llm.corpora import make_edge_case_documents


@pytest.fixture(autouse=True, scope="package")
def few_partitions(spark):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 3)
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("odd") / "documents.parquet")
    make_edge_case_documents(spark).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture
def no_broadcasts(monkeypatch, settings):
    """Disable broadcast joins to exercise the join strategies used for large tables."""
    monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
