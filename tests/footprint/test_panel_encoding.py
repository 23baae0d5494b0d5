import pyarrow.parquet as pq

from riskpanel.sources.folder import Folder
from riskpanel.sources.panels import write_panel


def test_series_shared_across_stocks_are_compressed_losslessly(spark, tmp_path):
    df = spark.range(0, 40_000, 1, 1).selectExpr(
        "id",
        "date_add(DATE'2020-01-01', int(id % 250)) AS date",
        "sin(hash(id % 250, pmod(hash(id DIV 250), 12))) AS sector_return",
    )
    stored_df = write_panel(Folder(spark, str(tmp_path)), "panel", df)
    assert sorted(stored_df.collect()) == df.collect()
    (parquet_file,) = tmp_path.rglob("*.parquet")
    returns_metadata = pq.read_metadata(parquet_file).row_group(0).column(2)
    distinct_bytes = 12 * 250 * 8
    assert returns_metadata.total_compressed_size < 1.1 * distinct_bytes
