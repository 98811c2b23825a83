"""Unicode normalization, which Spark SQL has no built-in for."""

import unicodedata

import pandas as pd
from pyspark.sql import Column, functions as F, types as T


@F.pandas_udf(T.StringType())
def _nfc(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if v is None else unicodedata.normalize("NFC", v))


def nfc(text: Column) -> Column:
    """NFC form of ``text``. Pure-ASCII strings are already in NFC, so only
    the others cross into Python."""
    from lumicat.session import ship_package
    ship_package()
    needs_python = F.when(~text.rlike(r"^[\x00-\x7F]*$"), text)
    return F.coalesce(_nfc(needs_python), text)
