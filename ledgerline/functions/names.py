"""Matching keys for client names typed in different ways.

Spark has no Unicode normalization function, so the key is computed by a
vectorized (Arrow-batched) pandas UDF.  Callers apply it to distinct names
after aggregating, so it runs once per name, never once per order line.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this small module with the UDF itself, so Python workers need no
# installed copy of the package to run it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def name_key_text(name: str | None) -> str | None:
    """NFC form, outer white space removed, inner runs made one space, case folded."""
    if name is None:
        return None
    key = " ".join(unicodedata.normalize("NFC", name).split()).casefold()
    return key or None


@F.pandas_udf(T.StringType())
def name_key(names: pd.Series) -> pd.Series:
    """Vectorized :func:`name_key_text` over a column of names."""
    return names.map(name_key_text, na_action="ignore")
