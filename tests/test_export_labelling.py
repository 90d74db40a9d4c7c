"""Labelling raw export files, fault codes by driving state, and correlations of features."""

import glob
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripwise.operators.clustering import fit_scaler, standardize
from tripwise.operators.windows import WindowParams, window_features
from tripwise.plans import labelling
from tripwise.plans.exports import clean_export_rows, refused_files
from tripwise.plans.features import FeatureSet
from tripwise.plans.fitting import correlations
from tripwise.sources import tables


def test_export_files_are_labelled_file_by_file(spark, sf001):
    lines = tables.export_lines(spark, sf001)
    folder = labelling.fit_exports_for_labels(lines)
    codes = spark.createDataFrame([(i, 10 + i) for i in range(6)], "cluster_id int, Status_Code long")
    rows = labelling.label_exports(spark, folder, codes).toPandas()
    clean = clean_export_rows(lines).toPandas()
    refused = {r.file_id for r in refused_files(lines).collect()}
    assert refused and refused == {r.file_id for r in spark.read.parquet(f"{folder}/quarantine").collect()}
    assert not refused & set(rows.file_id)
    starts = {}
    for w in spark.read.parquet(f"{folder}/assigned").collect():
        starts.setdefault((w.file_id, w.start_time_int), set()).add(10 + w.cluster if w.cluster < 6 else None)
    want = sorted(((r.file_id, r.line_no, s) for r in clean.itertuples() for s in starts.get((r.file_id, r.collectTime), {None})), key=str)
    got = sorted(((r.file_id, r.line_no, None if math.isnan(r.Status_Code) else int(r.Status_Code)) for r in rows.itertuples()), key=str)
    assert got == want and any(s for *_, s in got)


def test_windows_of_a_file_do_not_depend_on_other_files(spark, sf001):
    clean = clean_export_rows(tables.export_lines(spark, sf001))
    busiest = clean.groupBy("file_id").count().orderBy(F.desc("count"), "file_id").first().file_id

    def windows(rows):
        found = window_features(rows, labelling.EXPORT_FILE, WindowParams()).filter(F.col("file_id") == busiest)
        return sorted((r.trip_id, r.window_idx, r.start_time_int, r.rows) for r in found.collect())

    alone = windows(clean.filter(F.col("file_id") == busiest))
    assert alone and alone == windows(clean.withColumn("vin", F.lit("one vehicle")))


def test_fault_codes_by_state(spark):
    # Made-up codes.
    rows = [("A", 1, "P1, P2;;"), ("A", 1, "P2"), ("A", 2, None), ("A", 3, " ; "), ("B", 1, "P1"), ("B", 2, "p1")]
    codes = labelling.fault_codes(spark.createDataFrame(rows, "vin string, collectTime long, dtcCodes string"))
    assert {(r.vin, r.collectTime): sorted(r.codes) for r in codes.collect()} == {
        ("A", 1): ["P1", "P2"], ("A", 2): [], ("A", 3): [], ("B", 1): ["P1"], ("B", 2): ["p1"],
    }
    status = F.when((F.col("vin") == "A") | (F.col("collectTime") == 1), F.lit(7)).cast("long")
    found = {(r.code, r.Status_Code): tuple(r)[2:] for r in labelling.code_states(codes.withColumn("Status_Code", status)).collect()}
    assert found == {
        ("P1", 7): (2, 2, 4, 0.5, pytest.approx(0.5 / 0.4)),
        ("P2", 7): (1, 1, 4, 0.25, pytest.approx(0.25 / 0.2)),
        ("p1", None): (1, 1, 1, 1.0, pytest.approx(5.0)),
    }


def test_correlations_match_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(1e6, 1, 300)
    columns = {"a": x, "b": -2 * x + rng.normal(0, 1, 300), "c": np.full(300, 0.1), "d": rng.normal(0, 1e-3, 300)}
    table = spark.createDataFrame(list(zip(*[v.tolist() for v in columns.values()])), "a double, b double, c double, d double")

    def found(rows):
        scaler = fit_scaler(rows, list(columns))
        return {(r.feature_a, r.feature_b): r.correlation for r in correlations(FeatureSet(rows, scaler, standardize(rows, scaler, []), "", [])).collect()}

    got = found(table)
    assert list(got) == [("a", "b"), ("a", "c"), ("a", "d"), ("b", "c"), ("b", "d"), ("c", "d")]
    for (one, other), value in got.items():
        assert value is None if "c" in (one, other) else value == pytest.approx(np.corrcoef(columns[one], columns[other])[0, 1], abs=1e-9)
    assert set(found(table.limit(1)).values()) == {None}
