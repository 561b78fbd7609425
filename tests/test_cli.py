"""The command line lists jobs and runs one to a Parquet folder."""

from hydrogrid.__main__ import main


def test_list_names_jobs(capsys):
    main(["--list"])
    names = capsys.readouterr().out.split()
    assert "bus_series" in names and "scenario_export" in names


def test_runs_a_job_with_a_parameter(spark, data_dir, scratch):
    out = f"{scratch}/slice"
    main(["scenario_slice", str(data_dir / "sf0.001"), "--out", out, "--param", "label=Sim 1"])
    df = spark.read.parquet(out)
    assert df.count() > 0
    assert df.select("scenario").distinct().count() == 1
