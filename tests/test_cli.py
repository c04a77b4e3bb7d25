from feed_audit.__main__ import main


def test_flag_command_prints_the_days(spark, sf0001, capsys):
    assert main(["flag", "--report", "inventory", "--source-dir", sf0001, "--run-ts", "2026-12-30 09:30"]) == 0
    out = capsys.readouterr().out
    assert "scrapper_curr_on_hand_qty" in out and "2026/12/" in out
