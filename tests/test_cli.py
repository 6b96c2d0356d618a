"""The command line lists every report job."""

from cardwatch.__main__ import main, report_names


def test_lists_reports(capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == report_names()
    assert {"fraud_card_alerts", "high_value_alerts", "incremental_refresh", "top_merchants"} <= set(listed)
