"""Supporting documents: reading files, naming them in the store, linking
them to ledger lines, and the client directory."""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.sql import Row

from ledgerspark.operators import directory, documents
from ledgerspark.sources.files import read_book_files


def _write(folder: str, rel: str, data: bytes) -> str:
    path = os.path.join(folder, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)
    return path


def _files(spark, scratch_dir):
    # Made-up file bodies for the test.
    bodies = {
        "7/scan.pdf": b"%PDF first scan",
        "7/sub/scan.pdf": b"%PDF second scan",
        "7/a.b.PDF": b"two dots \x00\xff binary",
        "7/noext": b"plain",
        "8/scan.pdf": b"%PDF other book",
    }
    for rel, data in bodies.items():
        _write(scratch_dir, rel, data)
    return read_book_files(spark, scratch_dir), bodies


def test_read_book_files_keeps_bytes_and_book(spark, scratch_dir):
    files, bodies = _files(spark, scratch_dir)
    rows = {r.source_path.split(scratch_dir.rstrip("/"), 1)[1].lstrip("/"): r for r in files.collect()}
    assert set(rows) == set(bodies)
    for rel, r in rows.items():
        assert bytes(r.content) == bodies[rel]
        assert r.book_id == int(rel.split("/")[0])


def test_entry_documents_are_always_salted(spark, scratch_dir):
    files, bodies = _files(spark, scratch_dir)
    stored = spark.createDataFrame([], "book_id bigint, file_name string")
    result = documents.ingest_entry_documents(files, stored)
    rows = result.stored.collect()
    assert result.refused.count() == 0
    assert len(rows) == len(bodies)
    names = [(r.book_id, r.file_name) for r in rows]
    assert len(set(names)) == len(names)
    for r in rows:
        assert r.md5 == hashlib.md5(bytes(r.content)).hexdigest()
        base = os.path.basename(r.source_path)
        stem, ext = os.path.splitext(base)
        assert re.fullmatch(re.escape(stem) + r"_[a-p]{3}" + re.escape(ext), r.file_name), r.file_name
    again = {(r.source_path, r.file_name) for r in documents.ingest_entry_documents(files, stored).stored.collect()}
    assert again == {(r.source_path, r.file_name) for r in rows}


def test_review_documents_keep_free_names_and_salt_taken_ones(spark, scratch_dir):
    files, _ = _files(spark, scratch_dir)
    stored = spark.createDataFrame([Row(book_id=8, file_name="scan.pdf")])
    result = documents.ingest_review_documents(files, stored)
    by_path = {r.source_path: r.file_name for r in result.stored.collect()}
    names = {p.split(scratch_dir.rstrip("/"), 1)[1].lstrip("/"): n for p, n in by_path.items()}
    # Book 7: the first scan.pdf by path keeps its name, the other is salted.
    assert names["7/scan.pdf"] == "scan.pdf"
    assert re.fullmatch(r"scan_[a-p]{3}\.pdf", names["7/sub/scan.pdf"])
    assert names["7/a.b.PDF"] == "a.b.PDF"
    assert names["7/noext"] == "noext"
    # Book 8 already stores scan.pdf.
    assert re.fullmatch(r"scan_[a-p]{3}\.pdf", names["8/scan.pdf"])


def test_names_still_taken_after_salting_are_numbered(spark, scratch_dir):
    files, _ = _files(spark, scratch_dir)
    first = documents.ingest_review_documents(files, spark.createDataFrame([Row(book_id=8, file_name="scan.pdf")]))
    salted = [r.file_name for r in first.stored.filter("book_id = 8").collect()][0]
    # Now the store holds both the own and the salted name of book 8's file.
    stored = spark.createDataFrame([Row(book_id=8, file_name="scan.pdf"), Row(book_id=8, file_name=salted)])
    again = documents.ingest_review_documents(files, stored).stored.filter("book_id = 8").collect()
    assert [r.file_name for r in again] == [salted.replace(".pdf", "_2.pdf")]


def test_link_entry_documents(spark):
    entries = spark.createDataFrame(
        [Row(book_id=1, entry_id=i, document_ref=None if i != 3 else "old.pdf") for i in (1, 2, 3)]
    )
    links = spark.createDataFrame(
        [
            Row(seq=1, book_id=1, entry_id=1, file_name="C:\\scans\\a.pdf"),
            Row(seq=5, book_id=1, entry_id=1, file_name="/x/y/b.pdf"),
            Row(seq=2, book_id=1, entry_id=0, file_name="zero.pdf"),
            Row(seq=3, book_id=1, entry_id=99, file_name="unknown.pdf"),
            Row(seq=4, book_id=2, entry_id=2, file_name="other-book.pdf"),
        ]
    )
    got = {r.entry_id: r.document_ref for r in documents.link_entry_documents(entries, links).collect()}
    assert got == {1: "b.pdf", 2: None, 3: "old.pdf"}
    assert [r.seq for r in documents.refused_links(links).collect()] == [2]


def test_client_directory(spark):
    parties = spark.createDataFrame(
        [Row(code="A", name="Alpha", is_client="1"), Row(code="B", name="Beta", is_client="0"),
         Row(code="C", name="Gamma", is_client="1"), Row(code="D", name=None, is_client=None)]
    )
    clients = spark.createDataFrame([Row(code="A"), Row(code="A"), Row(code="B"), Row(code="D")])
    got = sorted(tuple(r) for r in directory.client_directory(parties, clients).collect())
    assert got == [("A", "Alpha")]
