"""End-to-end tests for CLI workflows."""

import pandas as pd

from gaugeworks.cli import main
from gaugeworks.sources.versioned import VersionedTable


def export_table_as_csv(data_dir: str, table_name: str, output_dir) -> str:
    pdf = pd.read_parquet(f"{data_dir}/{table_name}.parquet")
    order_col = pdf.columns[0]
    pdf.sort_values(order_col).drop(columns=order_col).to_csv(
        output_dir / f"{table_name}.csv", index=False
    )
    return f"{output_dir}/{table_name}.csv"


def test_train_promote_and_score(spark, small_data, tmp_path):
    export_path = export_table_as_csv(small_data, "measurements", tmp_path)
    model_args = ["--models", f"{tmp_path}/models"]
    config_args = ["--rules", f"{small_data}/feature_rules.parquet"]
    config_args += [
        "--manifest",
        export_table_as_csv(small_data, "model_manifest", tmp_path),
    ]
    main(
        [
            "train-manifest",
            export_path,
            f"{tmp_path}/training",
            *config_args,
            *model_args,
        ]
    )
    main(["promote", *model_args, "--name", "deck_b", "--version", "1"])
    config_args += [
        "--limits",
        export_table_as_csv(small_data, "spec_limits", tmp_path),
    ]
    main(
        [
            "score",
            export_path,
            str(tmp_path),
            *config_args,
            *model_args,
            "--version",
            "production",
        ]
    )
    report = pd.read_csv(tmp_path / "reports" / "prediction_autosave.csv")
    assert len(report) == 4 and report.FeatureName_io.str.startswith("Sweep").all()


def test_train_predict_and_show(spark, small_data, tmp_path, capsys):
    model_args = ["--models", f"{tmp_path}/models", "--name", "shift"]
    export_path = export_table_as_csv(small_data, "training_matrix", tmp_path)
    main(
        [
            "train",
            export_path,
            str(tmp_path),
            *model_args,
            "--trees",
            "2",
            "--inputs",
            "input_09",
        ]
    )
    table_path = f"{small_data}/training_matrix.parquet"
    main(["predict", table_path, f"{tmp_path}/scored", *model_args, "--version", "1"])
    scored_pdf = VersionedTable(spark, f"{tmp_path}/scored").read().toPandas()
    assert (
        len(scored_pdf) == len(pd.read_parquet(table_path))
        and scored_pdf.predicted_target_1.notna().all()
    )
    main(["show", f"{tmp_path}/metrics"])
    assert "adjusted_r2" in capsys.readouterr().out


def test_runs_predefined_query(spark, small_data, tmp_path):
    main(["query", small_data, str(tmp_path), "--name", "top_training_rows"])
    assert VersionedTable(spark, str(tmp_path)).read().count() == 5
