"""Text normalization for tolerant title and artist matching."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _normalizer():
    # Built inside a function so that Spark ships the code itself to the Python workers,
    # which then need nothing but the standard library and pandas.
    def normalize(values: pd.Series) -> pd.Series:
        return values.map(lambda v: unicodedata.normalize("NFC", v).strip().lower(), na_action="ignore")

    return normalize


# Unicode NFC, surrounding white space removed, then full Unicode lower-casing.
# Apply it to distinct texts, not to every event.
normalize_text = F.pandas_udf(_normalizer(), T.StringType())
