"""The command line runs the same jobs and prints their summaries."""

from __future__ import annotations

from airsift.__main__ import main


def test_report_and_one_monitor_cycle(spark, small_dir, scratch, capsys):
    assert main(["report", "site_ranking", "--tables", small_dir, "--rows", "3"]) == 0
    out = capsys.readouterr().out
    assert "rank_byavg" in out and "denserank_byavg" in out
    assert main(["monitor", "--tables", small_dir, "--once", "--log", f"{scratch}/log"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert lines and all(line.split(" — ")[0] in {"ALERT", "WARNING", "OK"} for line in lines)


def test_load_prints_counts_per_source(spark, small_dir, scratch, capsys):
    assert main(["load", "--tables", small_dir, "--out", f"{scratch}/readings"]) == 0
    out = capsys.readouterr().out
    assert "live_rows" in out and "dirty_rows" in out


def test_unknown_report_is_an_error(spark, small_dir):
    assert main(["report", "no_such_report", "--tables", small_dir]) == 2
