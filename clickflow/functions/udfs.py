"""User-defined SQL functions.

``random_suffix(s)`` appends ``-`` and a letter from A to G.  It is registered
as a SQL function whose body is a Spark expression, so it runs inside
generated code with no Python worker.  ``register_random_suffix_pandas``
registers the same function as a vectorised pandas UDF, for environments that
want the Python form.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# The seven suffix letters, in order.
SUFFIX_LETTERS = ["A", "B", "C", "D", "E", "F", "G"]


def register_random_suffix(spark: SparkSession, name: str = "random_suffix",
                           seed: int | None = None) -> str:
    """Register ``name(s STRING) RETURNS STRING``.

    Unseeded, each call draws a fresh letter.  With ``seed`` the letter is a
    hash of (seed, value), so runs repeat and equal values get equal letters.
    """
    letters = ", ".join(f"'{c}'" for c in SUFFIX_LETTERS)
    if seed is None:
        pick = "CAST(floor(rand() * 7) AS INT) + 1"
    else:
        pick = f"CAST(pmod(xxhash64({int(seed)}, s), 7) AS INT) + 1"
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS STRING "
              f"RETURN concat(s, '-', element_at(array({letters}), {pick}))")
    return name


def register_random_suffix_pandas(spark: SparkSession, name: str = "random_suffix_py",
                                  seed: int | None = None) -> str:
    """The same function as an Arrow-batched pandas UDF."""
    import numpy as np
    import pandas as pd
    from pyspark.sql.functions import pandas_udf

    letters = np.array(SUFFIX_LETTERS)

    @pandas_udf("string")
    def suffix(values: pd.Series) -> pd.Series:
        rng = np.random.default_rng(seed)
        picks = letters[rng.integers(0, len(letters), size=len(values))]
        return values.str.cat(pd.Series(picks, index=values.index), sep="-")

    udf = suffix if seed is not None else suffix.asNondeterministic()
    spark.udf.register(name, udf)
    return name
