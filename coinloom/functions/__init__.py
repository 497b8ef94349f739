"""Column expressions for numbers, naive timestamps, CSV text, labels and seeded random values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so that downstream filters and projections reuse its result.

    Spark otherwise inlines an expression into every filter that uses it. It does not inline
    generator output.
    """
    return F.explode(F.array(expr))
