"""A labelling run that stops for a person's sheet and goes on with the saved fit."""

import os

import pytest
from pyspark.sql import functions as F

from tripwise.plans import labelling
from tripwise.plans.telemetry_reports import InputCheckError
from tripwise.sources import tables


def test_failed_input_checks_stop_before_any_write(spark, sf0001, monkeypatch):
    def refuse(*_):
        raise AssertionError("written before the checks")

    monkeypatch.setattr(labelling, "write_table", refuse)
    telemetry = tables.telemetry(spark, sf0001)
    for bad in (telemetry.drop("vehicleSpeed"), telemetry.withColumn("Status_Code", F.lit(1)), telemetry.withColumn("collectTime", F.lit(None).cast("long"))):
        with pytest.raises(InputCheckError):
            labelling.fit_for_labels(bad)
