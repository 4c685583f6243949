"""Boolean flags as numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def label_of(c: Column) -> Column:
    """1 for true, 0 for false, null stays null (the classifier's label)."""
    return c.cast("int")
