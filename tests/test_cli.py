from tessera import cli


def test_every_job_has_a_parser():
    for name in cli.JOBS:
        cli.build_parser(name)


def test_launch_arguments_are_typed():
    args = vars(cli.build_parser("degrees_of_separation").parse_args(["--tables", "t", "--start", "3", "--target", "14", "--max-depth", "4"]))
    assert (args["start"], args["target"], args["max_depth"]) == (3, 14, 4)
    args = vars(cli.build_parser("similar_items").parse_args(["--tables", "t", "--item-id", "50", "--min-score", "0.9"]))
    assert (args["item_id"], args["min_score"], args["min_pairs"], args["k"]) == (50, 0.9, 50, 10)


def test_cli_runs_a_job(spark, capsys):
    import os
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert cli.main(["degrees_of_separation", "--tables", tables, "--start", "1", "--target", "14"]) == 0
    assert "degrees" in capsys.readouterr().out


def test_cli_explains_a_plan(spark, capsys):
    import os
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert cli.main(["popular_items", "--tables", tables, "--explain"]) == 0
    assert "Physical Plan" in capsys.readouterr().out


def test_cli_writes_a_result(spark, scratch_dir):
    import os
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = f"{scratch_dir}/cli-popular"
    assert cli.main(["popular_items", "--tables", tables, "--k", "3", "--write", out]) == 0
    assert spark.read.parquet(out).count() == 3
