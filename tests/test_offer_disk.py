"""Tests for the recommender's temporary disk usage."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.support import settings
from tillwise.session import sparing_disk


def list_shuffle_files(spark) -> set[Path]:
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir).glob("*/shuffle_*.data")
    }


def test_configured_compression_codec_is_preserved(spark):
    codec_key = "spark.sql.parquet.compression.codec"
    with settings(spark, {codec_key: "gzip"}):
        with sparing_disk(spark):
            assert spark.conf.get(codec_key) == "gzip"
        assert spark.conf.get(codec_key) == "gzip"
