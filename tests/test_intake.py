"""The events table and its quarantine, through intake and replay."""

import pytest
from pyspark.sql import functions as F

from seqwatch.intake import Intake
from seqwatch.plans import changelog, outputs
from seqwatch.sources import tables
from tests.helpers import rows_of
from tests.test_decode_cases import BASE_ROW, message, row


@pytest.mark.parametrize("base", ["sample", "odd"])
def test_every_image_is_in_one_table(spark, request, tmp_path, base):
    base = request.getfixturevalue(base)
    intake, log = Intake(spark, f"{tmp_path}/t"), tables.change_log(spark, base)
    key = ["log_offset", "row_index"]
    first, rejects = rows_of(changelog.cdc_events(spark, base)), rows_of(changelog.cdc_rejects(spark, base))
    for _ in range(2):
        intake.take_in(log)
        assert rows_of(intake.events().where("not replayed").drop("replayed")) == first
        assert rows_of(intake.quarantine().select(*key, "reason")) == rejects

    by_name = changelog.cdc_events_by_name(spark, base)
    recovered = by_name.join(changelog.cdc_events(spark, base).select(*key), key, "left_anti")
    for _ in range(2):
        intake.replay()
        intake.take_in(log)
        assert rows_of(intake.events().where("not replayed").drop("replayed")) == first
        assert rows_of(intake.events().where("replayed").drop("replayed")) == rows_of(recovered.select(by_name.columns))
        moved = {(r.log_offset, r.row_index) for r in recovered.collect()}
        assert rows_of(intake.quarantine().select(*key, "reason")) == [r for r in rejects if r[:2] not in moved]
    images = rows_of(changelog.cdc_row_images(spark, base).select(*key))
    held = intake.events().select(*key).union(intake.quarantine().where("row_index is not null").select(*key))
    assert rows_of(held) == images
    assert rows_of(outputs.quarantine_replay(spark, base)) == rows_of(intake.events())


def test_new_messages_after_a_replay(spark, tmp_path):
    """The messages are made up for the test."""
    short = {k: v for k, v in BASE_ROW.items() if k not in ("c5", "c6", "c7", "c8")}
    log = spark.createDataFrame(
        [(1, message(rows=[short, row(door_id="x")])), (2, "{broken"), (2, "{broken"), (3, message(rows=[short]))],
        "log_offset bigint, value string",
    ).select("log_offset", F.lit(0).alias("kafka_partition"), F.timestamp_seconds("log_offset").alias("kafka_ts"), "value")
    intake = Intake(spark, f"{tmp_path}/t")
    intake.take_in(log.where("false"))
    intake.replay()
    assert intake.events().count() == intake.quarantine().count() == 0
    found = []
    for last in (2, 3):
        intake.take_in(log.where(f"log_offset <= {last}"))
        intake.replay()
        found.append([(r.log_offset, r.row_index, r.replayed) for r in intake.events().orderBy("log_offset").collect()])
    assert found == [[(1, 0, True)], [(1, 0, True), (3, 0, True)]]
    assert {(r.log_offset, r.row_index, r.reason) for r in intake.quarantine().collect()} == {
        (1, 1, "bad_int"), (2, None, "malformed_json")
    }
