"""Maintenance and loading keep every row they can't process, and jobs leave
their tables behind."""

from __future__ import annotations

import os
from glob import glob
from types import SimpleNamespace

import pytest
from tables import d, m, sf_dir, table

from ledgerspark.operators import balances, documents
from ledgerspark.storage import NoSharedFolder, checkpoint_root


def book(spark):
    return table(
        spark, "books",
        [{"book_id": 1, "company_code": "ACME", "kind": "DC", "company_name": "Acme", "fy_start": d("2020-01-01"), "fy_end": d("2020-12-31"), "closed_through": d("2020-03-31")}],
    )


def line(entry_id: int, month: str, kind: str = "E", **more) -> dict:
    return {
        "book_id": 1, "entry_id": entry_id, "account": "60100000", "journal": "AC", "folio": 0, "folio_line": 10, "period": d(month), "day": 5,
        "debit": m("10.00"), "credit": m("0.00"), "line_type": kind, "sub_line": int(kind != "E"), "label": "L", "voucher": "V",
    } | more


def test_taken_document_names_are_numbered_after_the_highest(spark):
    file = spark.createDataFrame([(1, "in/scan.pdf", bytearray(b"x"))], "book_id long, source_path string, content binary")
    taken: list[str] = []
    for expected in (None, "_2", "_3"):
        stored = spark.createDataFrame([(1, n) for n in taken], "book_id long, file_name string")
        result = documents.ingest_entry_documents(file, stored)
        name = result.stored.collect()[0].file_name
        assert result.refused.count() == 0 and name not in taken
        assert expected is None or name == taken[0].replace(".pdf", f"{expected}.pdf")
        taken.append(name)


def test_lines_without_an_account_are_counted(spark):
    entries = table(spark, "entries", [line(1, "2020-05-01", account=None), line(2, "2020-05-01")])
    found = {r.account: r.entry_count for r in balances.direct_balances(entries, book(spark)).collect()}
    assert found == {None: 1, "60100000": 1}


def written_by(spark, job, *tables: str, size: str = "sf0.001") -> tuple:
    """The job's result and the tables of the one folder it made."""
    root = checkpoint_root(spark).removeprefix("file:")
    before = set(glob(f"{root}/*"))
    result = job(spark, sf_dir(size))
    made = [f for f in set(glob(f"{root}/*")) - before if "-" in os.path.basename(f) and glob(f"{f}/*")]
    folder = next(f for f in made if all(os.path.exists(f"{f}/{t}.parquet") for t in tables))
    return (result, folder, *(spark.read.parquet(f"{folder}/{t}.parquet") for t in tables))


def test_a_cluster_needs_a_shared_folder():
    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf=SimpleNamespace(get=lambda *_: None), sparkContext=context)
    with pytest.raises(NoSharedFolder):
        checkpoint_root(session)
