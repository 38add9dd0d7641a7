"""Income bands from the demographic income labels.

A label's band is decided by the first number in it, in thousands: 'Under nK' labels and
ranges starting below 100 fall in 'Under 100K', ranges starting at 100 to 199 in
'100-199K', and 200 or more (or 'nK+' with n >= 200) in '200K+'. Labels without a
number ('Unknown', empty) have no band. A caller can pass an explicit label map instead.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Band names, lowest first.
INCOME_BANDS = ["Under 100K", "100-199K", "200K+"]


def income_band(label: Column, mapping: Mapping[str, str] | None = None) -> Column:
    """The band of an income label, or null when the label has no band."""
    if mapping is not None:
        expr = F.lit(None).cast("string")
        for text, band in mapping.items():
            expr = F.when(label == text, F.lit(band)).otherwise(expr)
        return expr
    first = F.regexp_extract(label, r"([0-9]+)", 1)
    n = F.when(first != "", first.cast("int"))
    starts_under = F.upper(F.btrim(label)).startswith("UNDER")
    return (
        F.when(n.isNull(), F.lit(None).cast("string"))
        .when(starts_under | (n < 100), F.lit(INCOME_BANDS[0]))
        .when(n < 200, F.lit(INCOME_BANDS[1]))
        .otherwise(F.lit(INCOME_BANDS[2]))
    )
