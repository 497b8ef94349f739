"""Normalized comparison keys for labels with inconsistent case, padding or Unicode form."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from coinloom.functions import ColumnOrName, as_column

# The characters with the Unicode property White_Space.
_WHITE_SPACE = "".join(
    map(
        chr,
        (*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B))
        + (0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
    )
)


def normalize_label(label: ColumnOrName) -> Column:
    """Normalize the label to Unicode NFC, trim whitespace and convert to lowercase.

    Spark has no Unicode normalization, so this uses a pandas UDF: apply it to distinct labels
    rather than to every row.
    """
    nfc_label = F.pandas_udf(_normalize_nfc, StringType())(label)
    return F.lower(F.btrim(nfc_label, F.lit(_WHITE_SPACE)))


def normalize_label_fast(label: ColumnOrName) -> Column:
    """Normalize case and padding only. Cheap enough for every row, and never returns null."""
    without_nbsp = F.replace(as_column(label), F.lit("\N{NO-BREAK SPACE}"), F.lit(" "))
    return F.coalesce(F.lower(F.trim(without_nbsp)), F.lit(""))


def _normalize_nfc(labels: pd.Series) -> pd.Series:
    return labels.str.normalize("NFC")
