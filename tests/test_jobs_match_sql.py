"""Every job with expected-result SQL returns what the SQL returns, on the small and the odd tables."""

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from cinecrate.plans import metadata as M

from .conftest import data_dir
from .helpers import assert_same, duck


def test_clean_metadata_matches_sql(spark):
    sf = data_dir("sf0.001")
    assert_same(M.clean_metadata(spark, sf), duck(sf), M.CLEAN_METADATA_SQL)


def test_clean_metadata_fails_on_kept_null_budget(spark):
    sf = data_dir("odd")
    with pytest.raises((PySparkException, Py4JJavaError)):
        M.clean_metadata(spark, sf).collect()


def test_strict_typing_does_not_rely_on_ansi_casts(spark):
    sf = data_dir("odd")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises((PySparkException, Py4JJavaError)):
            M.clean_metadata(spark, sf).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
