"""Tests that per-message report selection avoids broadcast joins, since every input grows with the mailbox."""

import re

from reportlift.jobs.mailbox import ingest_mailbox
from reportlift.storage.specs import LEDGER
from tests.support.builders import NOW, Mail, zip_archive, csv_report
from tests.support.compare import plans_run, collect_tuples


def test_report_selection_does_not_broadcast_reports(spark, dataset):
    # Synthetic mailbox data.
    mail = Mail().send(
        "one",
        {
            "media.zip": zip_archive({"notes.txt": b""}),
            "media.csv": csv_report("E/t/default"),
        },
    )
    mail.send("one", {"video.csv": None})
    with plans_run(spark) as operators:
        ingest_mailbox(dataset, *mail.frames(spark), NOW, per_message=True)
    assert collect_tuples(dataset.read(LEDGER), "filename", "outcome") == [
        ("media.csv", "loaded"),
        ("video.csv", "failed"),
    ]
    broadcasts = [details for name, details in operators if name == "BroadcastExchange"]
    assert not [
        details
        for details in broadcasts
        if re.search(r"\b(first_csv|message_pos|status)#", details)
    ]
