"""Request batches arrive with exact repeats; each request counts once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def once_per(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key``.

    Rows sharing the key are exact copies (delivered twice), so keeping
    any one is correct.  ``dropDuplicates`` combines map-side, so a key
    repeated many times never gathers all its copies in one task.
    """
    return df.where(F.col(key).isNotNull()).dropDuplicates([key])
