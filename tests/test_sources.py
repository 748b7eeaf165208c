"""Log sources and sinks: file round trips keep every record unchanged."""

import pytest

from eventide.schemas import RECORD_COLUMNS
from eventide.sources import tables
from eventide.sources.files import is_committed, write_once
from eventide.sources.log import read_log, write_log


@pytest.mark.parametrize("fmt", ["parquet", "json"])
def test_log_round_trip(spark, sf001, scratch_dir, fmt):
    records = tables.log_records(spark, sf001)
    path = f"{scratch_dir}/log-{fmt}"
    write_log(records, path, fmt=fmt)
    back = read_log(spark, path, fmt=fmt)
    assert back.columns == RECORD_COLUMNS
    assert back.exceptAll(records).count() == 0
    assert records.exceptAll(back).count() == 0


def test_write_once_skips_a_committed_folder(spark, scratch_dir):
    path = f"{scratch_dir}/once"
    df = spark.range(5)
    assert write_once(df, path, lambda w: w.parquet(path))
    assert is_committed(spark, path)
    assert not write_once(df, path, lambda w: w.parquet(path))
    assert spark.read.parquet(path).count() == 5
