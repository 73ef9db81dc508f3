"""Text keys for matching titles regardless of case, Unicode form and spacing.

Spark has no Unicode normalisation function, so this one step runs in Python on Arrow
batches (a vectorised pandas UDF); everything around it stays in the JVM.
"""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf


def normalise(text):
    """NFKC, full case folding, white-space runs made one space, ends trimmed."""
    if text is None:
        return None
    return " ".join(unicodedata.normalize("NFKC", text).casefold().split())


def _batch_normaliser():
    # Built on first use and self-contained, so Python workers need not import this package.
    import pandas as pd

    def normalise_batch(texts: pd.Series) -> pd.Series:
        import unicodedata as ud

        def one(t):
            return " ".join(ud.normalize("NFKC", t).casefold().split())

        return texts.map(one, na_action="ignore")

    return pandas_udf(normalise_batch, "string")


def normalised_text(c) -> Column:
    return _batch_normaliser()(F.col(c) if isinstance(c, str) else c)
