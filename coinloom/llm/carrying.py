"""Pass input columns through an operator without name collisions with its internal columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PREFIX = "carried:"


def wrap_columns(rows: DataFrame, **internal_cols: Column) -> DataFrame:
    """Add a reserved prefix to all input columns and append the derived internal columns."""
    names = [*(_PREFIX + name for name in rows.columns), *internal_cols]
    return rows.select("*", *internal_cols.values()).toDF(*names)


def carried(name: str) -> Column:
    """Reference a passthrough column of a wrapped DataFrame by its original name."""
    return F.col("`" + (_PREFIX + name).replace("`", "``") + "`")


def unwrap_columns(df: DataFrame, **outputs: Column) -> DataFrame:
    """Restore the input columns and append the outputs, which replace inputs of the same name."""
    names = [
        name.removeprefix(_PREFIX) for name in df.columns if name.startswith(_PREFIX)
    ]
    passthrough = [name for name in names if name.lower() not in outputs]
    return df.select(*map(carried, passthrough), *outputs.values()).toDF(
        *passthrough, *outputs
    )
