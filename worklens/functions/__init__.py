"""Column expressions built from Spark's own functions, so they stay in generated JVM code."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def label_codes(c: Column, labels: dict[str, str]) -> Column:
    """Display label of a code through a lookup map; codes without a label give null."""
    mapping = F.create_map(*[F.lit(x) for kv in labels.items() for x in kv])
    return F.try_element_at(mapping, c)
