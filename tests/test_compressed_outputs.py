"""Tests that large CSV outputs are compressed and contain the same data as uncompressed ones."""

import pandas as pd
import pytest
from churnspark.sources.csv_tables import UNCOMPRESSED_ROWS_SETTING, read_csv, write_csv
from churnspark.sources.tables import load_panel
from tests.support import assert_same_rows, read_csv_folder


@pytest.fixture
def all_tables_large(set_conf):
    set_conf(UNCOMPRESSED_ROWS_SETTING, "0")


def read_compressed_csv(table_dir):
    assert not list(table_dir.glob("*.csv"))
    return pd.concat(
        pd.read_csv(path, lineterminator="\n") for path in table_dir.glob("*.csv.gz")
    )


def test_large_table_compresses_to_under_half_size_and_round_trips(
    spark, odd_dir, tmp_path, set_conf
):
    panel = load_panel(spark, odd_dir)
    write_csv(panel, f"{tmp_path}/small")
    set_conf(UNCOMPRESSED_ROWS_SETTING, "100")
    write_csv(panel, f"{tmp_path}/large")

    csv_bytes, gzip_bytes = (
        sum(path.stat().st_size for path in tmp_path.glob(f"{subdir}/part-*"))
        for subdir in ("small", "large")
    )
    assert gzip_bytes < csv_bytes / 2
    assert_same_rows(
        read_csv(spark, f"{tmp_path}/large", panel.schema).toArrow(), panel.toArrow()
    )
    pd.testing.assert_frame_equal(
        read_compressed_csv(tmp_path / "large"), read_csv_folder(tmp_path / "small")
    )


def test_compressed_output_overwrites_previous_uncompressed_files(
    spark, odd_dir, tmp_path, set_conf
):
    panel = write_csv(load_panel(spark, odd_dir), str(tmp_path))
    set_conf(UNCOMPRESSED_ROWS_SETTING, "0")
    write_csv(panel, str(tmp_path))
    assert len(read_compressed_csv(tmp_path)) == panel.count()
