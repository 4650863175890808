"""Documents keep every field from delivery to export."""

from __future__ import annotations

import json
import os

from docflow.operators import collection as coll
from docflow.plans.airports import document_leaves, export_documents, import_airport_files

# Made-up documents whose fields differ; the fourth repeats a key.
DOCUMENTS = [
    '{"ident":"A1","name":null,"runways":[{"len":1200.5,"lit":true},{}],"a.b":{"c":[]}}',
    '{"ident":7,"extra":"line\\nbreak \\u00e9"}',
    "{}",
    '{"ident":"D","ident":"E"}',
]


def _landing(folder: str, name: str, lines: list[str]) -> str:
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", encoding="utf-8") as file:
        file.write("".join(f"{line}\n" for line in lines))
    return folder


def test_whole_documents_survive_import_and_export(spark, tmp_dir):
    landing = _landing(f"{tmp_dir}/in", "a.jsonl", [*DOCUMENTS, "", '{"cut":', "[1]"])
    typed = import_airport_files(spark, landing, f"{tmp_dir}/db", quarantine=f"{tmp_dir}/bad")
    assert {r.line_no: r.ident for r in typed.collect()} == {1: "A1", 2: "7", 3: None, 4: "E"}
    assert sorted(r.line_no for r in spark.read.parquet(f"{tmp_dir}/bad").collect()) == [6, 7]
    path = export_documents(spark, f"{tmp_dir}/db", f"{tmp_dir}/out", "all.json")
    assert [n for n in os.listdir(f"{tmp_dir}/out") if not n.endswith(".crc")] == ["all.json"]
    with open(path, encoding="utf-8") as file:
        exported = {d.pop("line_no"): d for d in map(json.loads, file)}
    assert all(d.pop("file_name") == "a.jsonl" and d.pop("_id") for d in exported.values())
    assert exported == {i + 1: json.loads(text) for i, text in enumerate(DOCUMENTS)}
    leaves = {(r.line_no, *r.path): (r.json_type, r.text, r.number) for r in document_leaves(spark, path).collect()}
    assert leaves == {
        (1, "ident"): ("string", "A1", None), (1, "name"): ("null", None, None), (1, "runways", "0", "len"): ("number", None, 1200.5),
        (1, "runways", "0", "lit"): ("boolean", "true", None), (1, "runways", "1"): ("object", None, None), (1, "a.b", "c"): ("array", None, None),
        (2, "ident"): ("number", None, 7.0), (2, "extra"): ("string", "line\nbreak é", None), (3,): ("object", None, None), (4, "ident"): ("string", "E", None),
    }


def test_importing_an_export_again_replaces_its_documents(spark, tmp_dir):
    import_airport_files(spark, _landing(f"{tmp_dir}/in", "a.jsonl", DOCUMENTS), f"{tmp_dir}/db", load_id="007")
    import_airport_files(spark, _landing(f"{tmp_dir}/more", "b.jsonl", ['{"ident":"B"}']), f"{tmp_dir}/db")
    export_documents(spark, f"{tmp_dir}/db", f"{tmp_dir}/out", "all.json")
    before = {r["_id"] for r in coll.read_collection(spark, f"{tmp_dir}/db").collect()}
    import_airport_files(spark, f"{tmp_dir}/out", f"{tmp_dir}/db")
    after = [r["_id"] for r in coll.read_collection(spark, f"{tmp_dir}/db").collect()]
    assert len(after) == 5 and set(after) == before


def test_documents_replace_stored_ones_with_their_id(spark, tmp_dir):
    path, ddl = f"{tmp_dir}/db", "_id STRING, v INT"
    coll.append_documents(spark.createDataFrame([("a", 1), ("b", 1), (None, 1)], ddl), path, load_id="one")
    coll.append_documents(spark.createDataFrame([("a", 2), ("c", 2), ("c", 2)], ddl), path, load_id="two")
    assert sorted((r["_id"], r.v) for r in coll.read_collection(spark, path).collect() if "-" not in r["_id"]) == [("a", 2), ("b", 1), ("c", 2)]
    assert coll.read_collection(spark, path).count() == 4
