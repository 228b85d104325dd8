"""The scheduled job from the first request on, late files, and tables that SQL finds by name."""

from __future__ import annotations

import json
import os
import uuid
from datetime import UTC, datetime
from threading import Thread

import pytest
from pyspark.sql import functions as F

from batchflow.functions.schemas import CLEAN_SCHEMA
from batchflow.operators.quality import QualityGateError
from batchflow.plans import catalog
from batchflow.plans.api import IngestError, trace_products
from batchflow.sinks.table import NamedTable
from batchflow.workspace import run_dir

# Made up for the test; no service is contacted.
SETTINGS = dict.fromkeys(("account", "user", "password", "warehouse", "database", "schema"), "made-up")


@pytest.fixture
def table(spark):
    return NamedTable(spark, f"products_{uuid.uuid4().hex}", run_dir(spark, "warehouse"))


def serve(folder, ds, pages):
    """Pages as files that the job requests; a page of None is missing."""
    for skip, page in enumerate(pages):
        if page is not None:
            (folder / f"{ds}-{skip * 2}").write_text(page if isinstance(page, str) else json.dumps({"products": page}))
    return f"file://{folder}/{{run_date}}-{{skip}}"


def product(i, **fields):
    return {"id": i, "title": f"t{i}", "category": "toys", "price": 2.5, "stock": 1} | fields


def rows(spark, table):
    return sorted(map(tuple, spark.sql(f"SELECT dt, id, price FROM {table.name}").collect()))


def test_runs_from_the_api(spark, tmp_path, table):
    root, today = str(tmp_path / "zones"), datetime.now(UTC).date().isoformat()
    url = serve(tmp_path, today, [[product(1), product(2, price="7.50")], [product(1, price=9), product(3, price=-1)]])

    def run(ds=None, settings=SETTINGS, pages=2):
        return catalog.run_from_api(spark, url, root, table, settings, ds, total=2 * pages, page_size=2)

    assert run(settings=None)["status"] == "skipped" and not table.exists()
    for _ in range(2):  # a second run gives the same table
        done = run()
        assert (done["ds"], done["landed"], done["loaded"], done["status"]) == (today, 4, 2, "loaded")
        assert len(done["checks"]) == 5 and all(r["success"] for r in done["checks"])
        assert rows(spark, table) == [(today, 1, 2.5), (today, 2, 7.5)]

    for ds, pages, error in [("2025-01-02", [[product(1)], None], IngestError), ("2025-01-03", ["[]", "{}"], IngestError),
                             ("2025-01-04", ["{}", "{}"], QualityGateError),
                             ("2025-01-05", [[product(5, category="home/garden")], []], QualityGateError)]:
        serve(tmp_path, ds, pages)
        with pytest.raises(error):
            run(ds)
    assert len(rows(spark, table)) == 2
    with pytest.raises(ValueError):
        run("2025-13-99")


def test_each_page_is_requested_once(spark, tmp_path, table, monkeypatch):
    from batchflow.plans import api

    asked = []
    plain = api.read_pages
    monkeypatch.setattr(api, "read_pages", lambda spark, *a: asked.append(a) or plain(spark, *a))
    url = serve(tmp_path, "2025-01-01", [[product(1)], [product(2)]])
    os.mkfifo(tmp_path / "2025-01-01-4")  # a pipe gives its text a single time
    writer = Thread(target=(tmp_path / "2025-01-01-4").write_text, args=[json.dumps({"products": [product(3)]})], daemon=True)
    writer.start()
    done = catalog.run_from_api(spark, url, str(tmp_path / "zones"), table, SETTINGS, "2025-01-01", offsets=[0, 2, 4])
    writer.join()
    assert done["loaded"] == 3 and len(asked) == 1


def test_late_lines_restate_their_dates(spark, table):
    def line(dt, day, item):
        return (dt, f"{dt}-{day}", 1, datetime.fromisoformat(f"{day}T12:00:00+00:00"), json.dumps(item))
    lines = spark.createDataFrame([
        line("2025-01-01", "2025-01-01", product(1)), line("2025-01-01", "2025-01-03", product(1, price=8)),
        line("2025-01-01", "2025-01-02", product(2)), line("2025-01-02", "2025-01-02", product(3)),
        line("2025-01-03", "2025-01-05", product(4, category="a/b")), line("2025-01-04", "2025-01-05", product(5))],
        "dt string, object_key string, line_no bigint, landed_at timestamp, line string")
    zone, on_time = run_dir(spark, "processed"), catalog.days_late() <= 0
    catalog.backfill(spark, lines.where(on_time), zone, table, run_dir(spark, "progress"))
    untouched = table.read().where("dt = '2025-01-02'").select(F.input_file_name()).collect()
    for first in (True, False):  # a second run finds nothing new
        report = sorted(map(tuple, catalog.restate_late_days(spark, lines, zone, table).collect()))
        assert report == [("2025-01-01", 2, 1 if first else 2, 2, True, True, 2),
                          ("2025-01-03", 1, 0 if first else 1, 1, False, False, 0),
                          ("2025-01-04", 1, 0 if first else 1, 1, not first, True, 1)]
    assert rows(spark, table) == [("2025-01-01", 1, 2.5), ("2025-01-01", 2, 2.5), ("2025-01-02", 3, 2.5), ("2025-01-04", 5, 2.5)]
    assert table.read().where("dt = '2025-01-02'").select(F.input_file_name()).collect() == untouched
    assert catalog.restate_late_days(spark, lines.where(on_time), zone, table).count() == 0


def test_new_fields_reach_the_warehouse(spark, table, tmp_path):
    def attempt(ds, *products, status=200):
        return (ds, 0, status, 1, int(ds[-1]), json.dumps({"products": products}))
    attempts = spark.createDataFrame([
        attempt("2025-01-01", product(1, off="2.50"), product(1, off=9), product(2, off="x"), product(3, off=1, stock=-1)),
        attempt("2025-01-02", product(1, off=3), status=500), attempt("2025-01-03", product(1, off=4, category="a/b"))],
        "run_date string, page_offset bigint, http_status int, fetched_at int, response_id bigint, body string")
    table.ensure(CLEAN_SCHEMA)
    table.append(clean(spark, "2025-01-01", "2025-01-02", "2025-01-03"))
    for _ in range(2):  # a second run gives the same table
        loaded = catalog.add_product_fields(spark, attempts, ["off"], str(tmp_path), table)
        assert loaded == {"2025-01-01": 2, "2025-01-02": None, "2025-01-03": None}
        assert table.read().columns == [*CLEAN_SCHEMA.names, "off"]
        assert sorted(map(tuple, table.read().select("dt", "id", "off").collect()), key=str) == [
            ("2025-01-01", 1, 2.5), ("2025-01-01", 2, None), ("2025-01-02", 1, None), ("2025-01-03", 2, None)]


def test_products_are_traced(spark):
    def attempt(ds, offset, products, status=200):
        return (ds, offset, status, 1, offset + int(ds[-1]), json.dumps({"products": products}))
    attempts = spark.createDataFrame([
        attempt("2025-01-01", 0, [product(1, price=None), product(2), product(2), product(None), product("x"), product(5, stock=-1)]),
        attempt("2025-01-01", 100, [product(1), product(6, price="NaN"), product(7, stock="n"), product(8, price=-2)]),
        attempt("2025-01-02", 0, [product(1)]), attempt("2025-01-02", 100, [], status=500),
        attempt("2025-01-03", 0, [product(1, category="a/b"), product(2), product(3, price="?")])],
        "run_date string, page_offset bigint, http_status int, fetched_at int, response_id bigint, body string")
    got = {}
    for r in trace_products(attempts).orderBy("run_date", "page_offset", "pos").collect():
        got.setdefault(r["run_date"], []).append((r["id"], r["fate"]))
    # One record without an id fails the first run's check; only ids that were sent twice are duplicates.
    assert got == {
        "2025-01-01": [(1, "null_price"), (2, "held_back"), (2, "duplicate"), (None, "held_back"), (None, "duplicate"),
                       (5, "negative_stock"), (1, "duplicate"), (6, "held_back"), (7, "null_stock"), (8, "negative_price")],
        "2025-01-02": [(1, "run_failed")], "2025-01-03": [(1, "held_back"), (2, "held_back"), (3, "null_price")]}


def clean(spark, *days):
    cells = [{"id": i, "price": 1.0, "dt": d} for i, d in enumerate(days)]
    return spark.createDataFrame([tuple(c.get(f) for f in CLEAN_SCHEMA.names) for c in cells], CLEAN_SCHEMA)


def test_named_table(spark, table):
    assert table.ensure(CLEAN_SCHEMA) and not table.ensure(CLEAN_SCHEMA) and table.read().count() == 0
    table.append(clean(spark, "2025-01-01", "2025-01-02"))
    assert len(rows(spark, table)) == 2 and table.read().columns == CLEAN_SCHEMA.names
    table.replace_dates(clean(spark, "2025-01-02"))
    spark.sql(f"INSERT INTO {table.name} BY NAME SELECT * FROM {table.name} WHERE dt = '2025-01-01'")
    assert rows(spark, table) == [("2025-01-01", 0, 1.0)] * 2 + [("2025-01-02", 0, 1.0)]

    again = NamedTable(spark, table.name)  # found without its path
    before = again.read()
    assert catalog.repair_duplicates(spark, again, run_dir(spark, "repaired")) == {"2025-01-01": 1, "2025-01-02": 0}
    assert len(rows(spark, table)) == 2
    assert before.count() == 3  # a reader that began before the switch still sees the old table


def test_new_table_needs_a_path(spark):
    with pytest.raises(ValueError):
        NamedTable(spark, f"products_{uuid.uuid4().hex}").ensure()
