"""Small hand-made inputs for the tests (all rows are invented for the tests)."""

from __future__ import annotations

import datetime as dt
import json

FOCAL = "Snafflelax"
ALIASES = [
    ("Globbrin", "Globberin"), ("Globberin", "Globberin"),
    ("Snaffleflax", "Snafflelax"), ("Snafulopromazide-b (Snaffleflax)", "Snafflelax"),
    ("Vorbulon", "Vorbulon"), ("vorbulon.", "Vorbulon"),
    ("Beebliz%C3%B6x", "Beeblizox"), ("Beeblizox", "Beeblizox"),
]


def alias_table(spark, rows=ALIASES):
    return spark.createDataFrame([(a, p, p == FOCAL) for a, p in rows],
                                 "alias string, product string, focal boolean")


def body(records) -> str:
    """A double-encoded export body: a JSON array holding the records' JSON text."""
    return json.dumps([json.dumps(records)])


def record(acct, name, month, units, created=None):
    return {"acct_id": acct, "product_name": name, "date": month, "unit_sales": units,
            "created_at": created or f"{month} 12:00:00"}


def files_table(spark, files):
    """files: list of (file_name, received_at, body)."""
    rows = [(name, name.split("/")[0], dt.datetime.fromisoformat(at), text) for name, at, text in files]
    return spark.createDataFrame(rows, "file_name string, distributor string, received_at timestamp_ntz, body string")


def golden_sales_files(spark):
    """The worked example: four months, a1 and a2 buy the focal product, a3 the rest."""
    months = {
        "2021-01-01": [("a1", "Snaffleflax", 4), ("a3", "Globbrin", 2), ("a3", "Vorbulon", 2),
                       ("a3", "Beeblizox", 2)],
        "2021-02-01": [("a2", "Snafulopromazide-b (Snaffleflax)", 5), ("a3", " Globberin", 5),
                       ("a3", "vorbulon.", 5), ("a3", "Beebliz%C3%B6x", 5)],
        "2021-03-01": [("a1", "Snaffleflax", 3), ("a1", "\tSnaffleflax\n", 2), ("a3", "Globberin", 10),
                       ("a3", "Vorbulon", 5), ("a3", "Beeblizox", 5)],
        "2021-04-01": [("a2", "Snaffleflax", 4), ("a3", "Globberin", 2), ("a3", "Vorbulon", 2),
                       ("a3", "Beeblizox", 0)],
    }
    files = []
    for month, rows in months.items():
        recs = [record(a, n, month, u) for a, n, u in rows]
        files.append((f"d1/sales-{month}.json", f"{month[:8]}20 10:00:00", body(recs)))
    return files_table(spark, files)


def crm_table(spark, rows):
    """rows: list of (acct_id, date string[, event_type])."""
    full = []
    for i, row in enumerate(rows):
        acct, day = row[0], row[1]
        kind = row[2] if len(row) > 2 else "call"
        full.append((i, acct, day, kind, "r1", dt.datetime(2021, 1, 1), None))
    return spark.createDataFrame(
        full, "event_id bigint, acct_id string, date string, event_type string, rep_id string, "
              "logged_at timestamp_ntz, notes string")


def golden_crm(spark):
    return crm_table(spark, [
        ("a1", "2021-01-05"), ("a1", "2021-01-20"), ("a1", "2021-03-02"), ("a1", "2021-04-09"),
        ("a1", "2021-04-09"), ("a1", "2021-04-30"), ("a2", "2021-03-15"), ("a2", "2021-05-01"),
        ("a3", "2021-02-10")])
