"""Jobs that read one parse several times keep its events and refusals, not the parsed messages."""

import pytest

from seqwatch.plans import outputs
from seqwatch.streaming import jobs
from tests.helpers import kept_columns

#: Columns of parsed messages, which hold the text of every image.
PARSED = {"env", "images"}


@pytest.mark.parametrize(
    "job",
    [
        outputs.decoded_events_table,
        jobs.exit_alert_stream,
        jobs.alert_service_report,
        jobs.stream_alert_outbox,
        jobs.stream_alerts_with_doors,
        jobs.stream_decoded_events,
    ],
)
def test_parsed_messages_are_not_kept(spark, sample, monkeypatch, tmp_path, job):
    kept = kept_columns(spark, sample, monkeypatch, tmp_path, job)
    assert kept and not any(PARSED & columns for columns in kept)


def test_late_swipes_are_told_from_rows_kept_once(spark, sample, monkeypatch, tmp_path):
    """The time reached before each swipe takes several shuffles, and every output of a batch reads it."""
    kept = kept_columns(spark, sample, monkeypatch, tmp_path, jobs.stream_alert_outbox)
    assert sum("_m_before" in columns for columns in kept) == 1
