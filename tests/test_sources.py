"""Reading source folders: declared schemas, an optional segment table, the command line."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.errors import AnalysisException

from shelfwise.plans import queries as q
from shelfwise.schemas import RAW_SCHEMAS
from shelfwise.sources.tables import read_sources, table_path
from tests.conftest import sf_dir
from tests.fixture import Fixture


def _folder_without_segments(spark) -> str:
    fx = Fixture(spark, segments=None)
    folder = tempfile.mkdtemp(prefix="shelfwise-sources-test-")
    for name, df in fx.raw.items():
        df.write.parquet(table_path(folder, name))
    return folder


def test_sources_use_declared_schemas(spark, data_root):
    raw = read_sources(spark, sf_dir(data_root, "sf0.001"))
    assert sorted(raw) == ["customers", "products", "purchases", "segment_assignments"]
    for name, df in raw.items():
        assert df.schema == RAW_SCHEMAS[name]


def test_missing_segment_table_is_absent_and_recommendations_fall_back(spark):
    folder = _folder_without_segments(spark)
    assert "segment_assignments" not in read_sources(spark, folder)
    methods = {r["method"] for r in q.recommend_for_all(spark, folder).collect()}
    assert methods == {"global"}
    assert q.segment_profiles(spark, folder).count() == 0


def test_missing_required_table_is_an_error(spark):
    folder = tempfile.mkdtemp(prefix="shelfwise-sources-empty-")
    with pytest.raises(AnalysisException):
        read_sources(spark, folder)
