"""Small document tables that the tests of the text operators build, odd rows included."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], "doc_id bigint, text string, source string")


def save_documents(frame, folder, name: str = "documents") -> str:
    """Write a table where the per-table jobs look for it."""
    frame.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="session")
def empty_tables(no_documents, spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    save_documents(spark.createDataFrame([], "item_id bigint, text string"), folder, "benchmark")
    save_documents(spark.createDataFrame([], "doc_id bigint, quality int, toxic int"), folder, "labels")
    return save_documents(no_documents, folder)
