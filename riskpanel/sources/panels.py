"""Panel storage, partitioned by year so that reads benefit from partition pruning."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from riskpanel.functions.frames import with_columns
from riskpanel.functions.scalar import literal
from riskpanel.sources.folder import Folder

FEATURE_PANEL = "feature_panel"
TARGET_PANEL = "target_panel"

_YEAR_COLUMN = "panel_year"
# Dictionary encoding suits names, flags and one year of a single index's values. Prices and sector
# metrics repeat in runs and compress better with plain encoding, provided pages span the repeats.
_PARQUET_OPTIONS = {
    "parquet.dictionary.page.size": "4096",
    "parquet.page.row.count.limit": "50000",
    "parquet.compression.codec.zstd.level": "6",
}


def write_panel(output_folder: Folder, name: str, panel_df: DataFrame) -> DataFrame:
    """Write a panel partitioned by year, overwriting any previous version, and read it back."""
    with_year_df = with_columns(panel_df, {_YEAR_COLUMN: "year(date)"})
    output_folder.write(
        name,
        with_year_df,
        "parquet",
        [_YEAR_COLUMN],
        keep_other_partitions=False,
        options=_PARQUET_OPTIONS,
    )
    return output_folder.read(name, with_year_df.schema, "parquet").drop(_YEAR_COLUMN)


def filter_from_date(panel_df: DataFrame, start_date: dt.date) -> DataFrame:
    """Return rows on or after ``start_date``, pruning earlier years if the panel is partitioned."""
    if _YEAR_COLUMN in panel_df.columns:
        panel_df = panel_df.filter(f"{_YEAR_COLUMN} >= {start_date.year}").drop(
            _YEAR_COLUMN
        )
    return panel_df.filter(f"date >= {literal(start_date)}")
