"""The command line runs the star build and a window run into a folder."""

import os

from taxilake.__main__ import main


def test_star_and_window_from_the_command_line(spark, sf0001, scratch):
    main(["star", "--data", sf0001, "--out", f"{scratch}/star"])
    assert spark.read.parquet(f"{scratch}/star/monthly_zone_revenue").count() > 0
    main(["window", "--data", sf0001, "--out", f"{scratch}/lake", "--start", "2020-01-01", "--end", "2020-04-01",
          "--load-time", "2021-07-01 00:00:00"])
    assert sorted(os.listdir(f"{scratch}/lake")) == ["daily_report", "quarantine", "staged_trips", "trip_extracts",
                                                     "window_checks"]
