"""Two-pass outlier detection for very large datasets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from gaugeworks.functions.basic import column
from gaugeworks.operators.joins import lookup_join
from gaugeworks.operators.outliers import find_tukey_outliers
from gaugeworks.operators.quartiles import summarize
from gaugeworks.sources.versioned import save_table
from gaugeworks.workspace import checkpoint


def screen_outliers(
    df: DataFrame, value_col: str, group_cols: Sequence[str], output: str
) -> DataFrame:
    """Write Tukey outliers based on approximate quartiles and return their counts per group.

    Quantile sketches are non-deterministic, so the quartiles are checkpointed first. This keeps
    ``beyond_inner`` and ``beyond_outer`` exact for the reported ``q1`` and ``q3``.
    """
    quartiles_df = checkpoint(
        summarize(df, value_col, group_cols, exact=False).select(
            *group_cols, "n", "q1", "q3"
        )
    )
    outliers_df = save_table(
        find_tukey_outliers(df, value_col, group_cols, quartiles_df), output
    )
    counts_df = outliers_df.groupBy(*map(column, group_cols)).agg(
        count("*").alias("beyond_inner"),
        count_if(col("fence") == "outer").alias("beyond_outer"),
    )
    summary_df = lookup_join(quartiles_df, counts_df, group_cols, null_safe=True)
    return summary_df.fillna(0, ["beyond_inner", "beyond_outer"])
