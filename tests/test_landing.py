import json

from tidewater.plans.store import Warehouse
from tidewater.sources.landing import land_feed, landed_table, malformed_lines

NOW = "2026-01-01 00:00:00"


def put(root, batch, name, lines):
    folder = root / f"_batch_id={batch}"
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text("\n".join(lines) + "\n")


def test_landing_keeps_text_and_counts_each_bad_line_once(spark, tmp_path):
    # Made up for the test, with deliberately broken lines.
    put(tmp_path, "001", "a.jsonl", [json.dumps({"_record_type": "entity", "entity_id": "007 "}), "{broken"])
    put(tmp_path, "002", "b.jsonl", ["not json", "{]"])
    wh = Warehouse.scratch(spark, "landing-test")
    assert [land_feed(spark, str(tmp_path), "entity_raw", NOW, wh) for _ in range(2)] == [2, 0]
    put(tmp_path, "003", "c.jsonl", [json.dumps({"_record_type": "portfolio_entity_ownership", "ownership_id": "1"})])
    assert land_feed(spark, str(tmp_path), "entity_raw", NOW, wh) == 1
    rows = landed_table(wh, "entity_raw").select("_batch_id", "_source_file", "entity_id", "_record_type").collect()
    assert sorted(map(tuple, rows), key=str) == [("001", "a.jsonl", "007 ", "entity"),
                                                 ("003", "c.jsonl", None, "portfolio_entity_ownership")]
    assert sorted(map(tuple, malformed_lines(wh, "entity_raw").collect())) == [("001", "a.jsonl", 1), ("002", "b.jsonl", 2)]


def test_a_landing_that_stopped_halfway_leaves_nothing(spark, tmp_path):
    put(tmp_path, "001", "a.jsonl", [json.dumps({"_record_type": "entity", "entity_id": "1"})])
    wh = Warehouse.scratch(spark, "landing-test")
    commit, wh.put_json = wh.put_json, lambda *_: (_ for _ in ()).throw(OSError("stopped"))
    try:
        land_feed(spark, str(tmp_path), "entity_raw", NOW, wh)
    except OSError:
        pass
    assert not wh.has_table("raw/entity_raw")
    wh.put_json = commit
    assert land_feed(spark, str(tmp_path), "entity_raw", NOW, wh) == 1 and landed_table(wh, "entity_raw").count() == 1


def test_files_of_landed_batches_are_not_opened_again(spark, tmp_path):
    put(tmp_path, "001", "a.jsonl", [json.dumps({"_record_type": "entity", "entity_id": "1"})])
    wh = Warehouse.scratch(spark, "landing-test")
    assert land_feed(spark, str(tmp_path), "entity_raw", NOW, wh) == 1
    (tmp_path / "_batch_id=001" / "b.jsonl.gz").write_text("deliberately not a gzip file, so that reading it fails")
    put(tmp_path, "002", "c.jsonl", [json.dumps({"_record_type": "entity", "entity_id": "2"})])
    (tmp_path / "_batch_id=003").mkdir()
    (tmp_path / "_batch_id=003" / "empty.jsonl").touch()
    assert [land_feed(spark, str(tmp_path), "entity_raw", NOW, wh) for _ in range(2)] == [1, 0]
    assert {r[0] for r in landed_table(wh, "entity_raw").select("entity_id").collect()} == {"1", "2"}
