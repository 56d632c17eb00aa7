"""File connectors: JSON arrays, newline-delimited JSON and the fee CSV."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from rewardscope.plans.extracts import fee_breakdown_scan
from rewardscope.plans.landing import ndjson_roundtrip_job
from rewardscope.sources.files import read_fee_csv, read_json_array, read_ndjson, write_ndjson
from rewardscope.sources.schemas import VALIDATOR_SNAPSHOTS
from rewardscope.sources.tables import read_table


def test_json_array_of_prices(spark):
    folder = tempfile.mkdtemp(prefix="files-")
    # Made-up prices, with a repeated date kept as two rows.
    rows = [{"date": "2026-01-01", "sol_price_usd": 100.5}, {"date": "2026-01-01", "sol_price_usd": 101.0},
            {"date": "2026-01-02", "sol_price_usd": 99.0}]
    with open(os.path.join(folder, "prices.json"), "w") as f:
        json.dump(rows, f)
    got = sorted(tuple(r) for r in read_json_array(spark, folder).collect())
    assert got == [("2026-01-01", 100.5), ("2026-01-01", 101.0), ("2026-01-02", 99.0)]


def test_ndjson_round_trip_keeps_nulls(spark, sf001):
    folder = os.path.join(tempfile.mkdtemp(prefix="files-"), "snapshots")
    src = read_table(spark, sf001, "validator_snapshots")
    write_ndjson(src, folder)
    back = read_ndjson(spark, folder, VALIDATOR_SNAPSHOTS)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, src.collect()))
    with open(next(os.path.join(folder, n) for n in os.listdir(folder) if n.endswith(".json"))) as f:
        assert set(json.loads(f.readline())) == set(VALIDATOR_SNAPSHOTS.fieldNames())


# Made up: none of these is a list of prices.
@pytest.mark.parametrize("document", [
    '{"date": "2026-01-01", "sol_price_usd": 1.5}', '[{"x": 1}]', "[[1]]", "null", "[null]", "7", " ", '[{"date": "2026-01-01", "sol_price_usd": 1.5}',
    '[{"date": 20260101, "sol_price_usd": 1.5}]', '[{"date": "2026-01-01", "sol_price_usd": "1.5"}]', '[{"date": "2026-01-01"}]', "[] []",
])
def test_other_documents_than_price_lists_fail(spark, document):
    folder = tempfile.mkdtemp(prefix="files-")
    with open(os.path.join(folder, "prices.json"), "w") as f:
        f.write(document)
    with pytest.raises(Exception):
        read_json_array(spark, folder).collect()


def test_price_lists_may_be_empty_and_hold_nulls(spark):
    folder = tempfile.mkdtemp(prefix="files-")
    for name, document in (("a", "[]"), ("b", '[{"date": null, "sol_price_usd": 2, "more": {}}]\n')):
        with open(os.path.join(folder, name), "w") as f:
            f.write(document)
    assert [tuple(r) for r in read_json_array(spark, folder).collect()] == [(None, 2.0)]


GOOD = {f: None for f in VALIDATOR_SNAPSHOTS.fieldNames()} | {"vote_pubkey": "a\n\"\u2028é", "commission": 2**62 + 1, "epoch_vote_account": True}


# Made up: lines that are cut short, empty, of another shape, or have a field missing or of another type.
@pytest.mark.parametrize("line", [
    '{"snapshot_date": ', "", "{}", "[]", "null", json.dumps([GOOD]), json.dumps({k: v for k, v in GOOD.items() if k != "status"}),
    json.dumps(GOOD | {"commission": "5"}), json.dumps(GOOD | {"epoch_credits": [[1, 2, 3]]}), json.dumps(GOOD | {"commission": 2**70}), json.dumps(GOOD) * 2,
])
def test_malformed_json_line_fails(spark, line):
    folder = tempfile.mkdtemp(prefix="files-")
    with open(os.path.join(folder, "part.json"), "w") as f:
        f.write(json.dumps(GOOD) + "\n")
    assert [r.asDict() for r in read_ndjson(spark, folder, VALIDATOR_SNAPSHOTS).collect()] == [GOOD]
    with open(os.path.join(folder, "part.json"), "a") as f:
        f.write(line + "\n")
    with pytest.raises(Exception):
        read_ndjson(spark, folder, VALIDATOR_SNAPSHOTS).collect()


def test_a_date_that_leaves_the_input_leaves_the_result(spark, sf0001):
    source = read_table(spark, sf0001, "validator_snapshots")
    last = max(r[0] for r in source.select("snapshot_date").distinct().collect())
    folder = tempfile.mkdtemp(prefix="files-")
    table = os.path.join(folder, "validator_snapshots.parquet")
    source.write.parquet(table)
    before = ndjson_roundtrip_job(spark, folder)
    assert before.count() == source.count()
    source.where(F.col("snapshot_date") < last).write.mode("overwrite").parquet(table)
    assert ndjson_roundtrip_job(spark, folder).count() == source.where(F.col("snapshot_date") < last).count()
    assert before.count() == source.count()


def test_fee_csv_export(spark):
    folder = tempfile.mkdtemp(prefix="files-")
    with open(os.path.join(folder, "fees.csv"), "w") as f:
        f.write("Series,Date,Value\nTips,1767312000000,1.5\nBase Fees,1767312060000,2.25\n")
    scanned = fee_breakdown_scan(read_fee_csv(spark, folder)).collect()
    assert sorted((r["series"], r["fee_date"].isoformat(), r["value_sol"]) for r in scanned) == [
        ("Base Fees", "2026-01-02", 2.25), ("Tips", "2026-01-02", 1.5)]
