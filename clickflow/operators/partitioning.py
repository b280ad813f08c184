"""Rule-based placement of rows into a fixed number of partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def partition_by_rule(df: DataFrame, key: str, rule: dict, default: int, num_partitions: int,
                      id_col: str = "partition_id") -> DataFrame:
    """Place each row in partition ``rule[key]`` (``default`` otherwise).

    Exact matches only (case matters; null goes to ``default``).  The target
    ids are checked against ``num_partitions`` up front.  Rows are moved with
    one shuffle that uses the id directly as the partition number.
    """
    targets = set(rule.values()) | {default}
    bad = [t for t in targets if not 0 <= t < num_partitions]
    if bad:
        raise ValueError(f"partition ids {sorted(bad)} outside 0..{num_partitions - 1}")
    expr = F.lit(default)
    for value, target in rule.items():
        expr = F.when(F.col(key) == F.lit(value), F.lit(target)).otherwise(expr)
    tagged = df.withColumn(id_col, expr.cast("int"))
    return tagged.repartitionById(num_partitions, F.col(id_col))
