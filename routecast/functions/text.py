"""Text helpers that Spark has no built-in for."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def _nfc(s: pd.Series) -> pd.Series:
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v))


# Python workers receive the function itself, so they need not import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def nfc(col: Column) -> Column:
    """Unicode NFC form of a string (Arrow-batched; apply to distinct values, not raw rows)."""
    return _nfc(col)


def canonical_station(col: Column) -> Column:
    """Canonical station code: NFC form, leading and trailing white space removed, upper case."""
    # Java's \s knows ASCII blanks only unless the pattern asks for Unicode's.
    return F.upper(F.regexp_replace(nfc(col), r"(?U)^\s+|\s+$", ""))
