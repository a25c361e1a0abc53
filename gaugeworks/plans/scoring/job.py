"""End-to-end batch scoring job."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gaugeworks.models.registry import ModelSource
from gaugeworks.operators.columns import cast_column
from gaugeworks.operators.ordering import union_all
from gaugeworks.plans.measurements import read_exports_with_non_decimal_rows
from gaugeworks.plans.scoring.classes import Classifier
from gaugeworks.plans.scoring.manifest import collect_model_specs
from gaugeworks.plans.scoring.predictions import REPORT_COLUMNS, ModelSet, build_report
from gaugeworks.plans.scoring.preparation import (
    find_non_numeric_problems,
    report_problems,
)
from gaugeworks.plans.scoring.reports import REPORT_HEADER, write_reports
from gaugeworks.sources.ordered_csv import read_ordered_csv
from gaugeworks.sources.versioned import save_table
from gaugeworks.workspace import create_local_df, materialize, run_concurrently


@dataclass(frozen=True)
class ScoringSetup:
    """The classifier, models and limits used to score measurements."""

    classifier: Classifier
    models: ModelSet
    limits: DataFrame

    @classmethod
    def from_csv(
        cls,
        spark: SparkSession,
        manifest: str,
        limits: str,
        classifier: Classifier,
        source: ModelSource,
        version: int | str = 1,
    ) -> "ScoringSetup":
        """Read the manifest and limits from CSV files with headers and load models from ``source``.

        Args:
            version: the version number or stage name to load for every model.
        """
        specs, limits_df = run_concurrently(
            lambda: collect_model_specs(read_manifest_csv(spark, manifest)),
            lambda: materialize(read_limits_csv(spark, limits)),
        )
        return cls(classifier, ModelSet.load(specs, source, version), limits_df)

    def report(self, raw_df: DataFrame) -> DataFrame:
        """Return one row per entity and output with its status, prediction and limits."""
        return build_report(self.models.score(raw_df, self.classifier), self.limits)

    def problems(self, raw_df: DataFrame) -> DataFrame:
        """Find non-numeric values, skipped models, and outputs with no fit or no limits."""
        spark = raw_df.sparkSession
        skipped_df = create_local_df(
            spark, self.models.skipped.items(), "subject string, detail string"
        )
        outputs_df = create_local_df(
            spark, [(key,) for key in self.models.outputs], "subject string"
        )
        missing_limits_df = outputs_df.join(
            self.limits, col("subject") == col("feature_key"), "left_anti"
        )
        unfitted_df = create_local_df(
            spark, self.models.unfitted, "subject string, detail string"
        )
        return union_all(
            [
                find_non_numeric_problems(raw_df, self.classifier),
                skipped_df.withColumn("problem", lit("skipped_model")),
                missing_limits_df.withColumn("problem", lit("missing_limits")),
                unfitted_df.withColumn("problem", lit("missing_fit")),
            ]
        )


class ScoringResult(NamedTuple):
    """Report rows with their model names, the written report paths, and any problems found."""

    report: DataFrame
    delivered: DataFrame
    problems: DataFrame


def run_scoring(
    raw_df: DataFrame,
    setup: ScoringSetup,
    output: str,
    strict: bool = False,
    upstream_problems: Sequence[DataFrame] = (),
    non_numeric_candidates_df: DataFrame | None = None,
) -> ScoringResult:
    """Score measurements and write ``problems``, ``predictions`` and ``reports`` under ``output``.

    Both tables are overwritten; existing reports for entities outside this run are preserved. In
    strict mode, any problem fails the job before a report is written. Rerun a failed job to recover.

    Args:
        non_numeric_candidates_df: a subset of ``raw_df`` that contains all its non-numeric values
            and is cheaper to scan.
    """
    columns = [*REPORT_COLUMNS, "model_name", "line"]
    detected_df = union_all(
        [
            setup.problems(
                raw_df
                if non_numeric_candidates_df is None
                else non_numeric_candidates_df
            ),
            *upstream_problems,
        ]
    )
    steps = (
        lambda: report_problems(detected_df, f"{output}/problems", strict),
        lambda: save_table(
            setup.report(raw_df).select(*columns), f"{output}/predictions"
        ),
    )
    problems_df, report_df = (
        [step() for step in steps] if strict else run_concurrently(*steps)
    )
    report_paths_df = write_reports(report_df, f"{output}/reports")
    return ScoringResult(report_df.drop("line"), report_paths_df, problems_df)


def score_files(
    spark: SparkSession,
    exports: str,
    output: str,
    setup: ScoringSetup,
    strict: bool = False,
) -> ScoringResult:
    """Run :func:`run_scoring` on a CSV file or directory, reporting unreadable files as problems.

    The exports are parsed twice, which is cheaper than materializing their rows.
    """
    (raw_df, unreadable_files_df), non_decimal_df = read_exports_with_non_decimal_rows(
        spark, exports
    )
    problems_df = unreadable_files_df.toDF("subject", "detail").withColumn(
        "problem", lit("unread_file")
    )
    return run_scoring(raw_df, setup, output, strict, [problems_df], non_decimal_df)


def read_manifest_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file with a header into ``line_no``, ``model_name``, ``inputs`` and ``outputs``."""
    columns = ["model_name", "inputs", "outputs"]
    manifest_df = read_ordered_csv(spark, path, columns).all_rows()
    return manifest_df.select(col("row_order").alias("line_no"), *columns)


def read_limits_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file with a header into ``line_no``, ``feature_key`` and both limit columns.

    The report's key header is accepted as an alias for ``feature_key``. A non-numeric limit raises
    an error.
    """
    columns = ["feature_key", "lower_limit", "upper_limit"]
    limits_df = read_ordered_csv(
        spark, path, columns, {"feature_key": REPORT_HEADER[0]}
    ).all_rows()
    typed_df = cast_column(
        cast_column(limits_df, "lower_limit", "double"), "upper_limit", "double"
    )
    return typed_df.select(col("row_order").alias("line_no"), *columns)
