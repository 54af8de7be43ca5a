"""The query catalogue lists every job exactly once."""

import pytest

from propspark.__main__ import main
from propspark.plans.catalog import all_queries


def test_catalog_has_the_jobs():
    names = set(all_queries())
    for expected in ("lift_report", "batch_inference", "tune_model", "streaming_prediction_upsert",
                     "roc_auc", "training_features", "model_leaderboard"):
        assert expected in names
    assert "train_and_publish" not in names and "score_snapshot" not in names
    assert len(names) == 78


def test_cli_lists(capsys):
    assert main(["list"]) == 0
    assert "lift_report:" in capsys.readouterr().out


def test_cli_scores_with_an_earlier_version(spark, sf0001, tmp_path):
    shared = ["--workspace", f"{tmp_path}/ws"]
    tuned = [(1, 2, 0.2, 2, 0.6, False), (2, 3, 0.3, 3, 0.7, True)]
    spark.createDataFrame(
        tuned, "trial_id int, max_depth int, learning_rate double, n_estimators int, roc_auc double, is_best boolean"
    ).write.parquet(f"{tmp_path}/trials")
    main(["run", "train_model", sf0001, *shared, "--params-from", f"{tmp_path}/trials", "--out", f"{tmp_path}/trained"])
    version = spark.read.parquet(f"{tmp_path}/trained").first().model_version
    main(["run", "batch_inference", sf0001, *shared, "--version", str(version), "--out", f"{tmp_path}/scores"])
    assert [r[0] for r in spark.read.parquet(f"{tmp_path}/scores").select("model_version").distinct().collect()] == [version]
    assert {r.value for r in spark.read.parquet(f"{tmp_path}/ws/tables/run_params").where("param = 'max_depth'").collect()} == {"3"}
    with pytest.raises(SystemExit):
        main(["run", "roc_auc", sf0001, "--version", "3"])
