"""Folder trees, moves and workflow changes, on small made-up rows."""

from quire.operators import catalog, changes
from quire.schemas import TABLE_SCHEMAS, WORKFLOW_SCHEMAS


def folders_of(spark, parents):
    """Folders of one project from {id: parent id}."""
    rows = [{"folder_id": i, "project_id": 1, "owner_id": 1, "name": f"f{i}", "parent_folder_id": p} for i, p in parents.items()]
    return spark.createDataFrame(rows, TABLE_SCHEMAS["folders"])


def test_long_chains_and_cycles(spark):
    deep = {i: i - 1 or None for i in range(1, 1001)}
    odd = {2001: 2003, 2002: 2001, 2003: 2002, 2004: 2003, 2005: 2005, 2006: 9999}
    got = {r.folder_id: r for r in catalog.folder_paths(folders_of(spark, deep | odd)).collect()}
    assert got[1000].path == " / ".join(f"f{i}" for i in range(1, 1001)) and (got[1000].depth, got[1000].top_id) == (1000, 1)
    assert [got[i].path for i in (2001, 2004, 2005, 2006)] == ["f2002 / f2003 / f2001", "f2001 / f2002 / f2003 / f2004", "f2005", "f2006"]


def test_moves_of_a_batch_close_no_cycle(spark):
    # 1 and 2 move into each other; 3, 4 and 5 would close a ring; 7 moves beneath itself; 8 just moves.
    folders = folders_of(spark, {i: None for i in range(1, 7)} | {7: 6, 8: 7, 9: 7})
    documents = spark.createDataFrame([{"document_id": 50, "project_id": 1, "folder_id": 1}, {"document_id": 51, "project_id": 2}], TABLE_SCHEMAS["doc_catalog"])
    asked = [("folder", a, b) for a, b in ((1, 2), (2, 1), (3, 4), (4, 5), (5, 3), (7, 9), (8, None))] + [("document", 50, 8), ("document", 51, 8)]
    moves = spark.createDataFrame(asked, "item_kind string, item_id long, target_folder_id long")
    judged = catalog.move_items(folders, documents, moves)
    assert {r.item_id: r.reason for r in judged.collect()} == {
        1: None, 2: "cycle", 3: None, 4: None, 5: "cycle", 7: "cycle", 8: None, 50: None, 51: "other_project"}
    new_folders, new_documents = catalog.apply_project_moves(folders, documents, judged)
    assert {r.folder_id: r.parent_folder_id for r in new_folders.collect()} == {1: 2, 2: None, 3: 4, 4: 5, 5: None, 6: None, 7: 6, 8: None, 9: 7}
    assert {r.document_id: r.folder_id for r in new_documents.collect()} == {50: 8, 51: None}


def test_workflow_changes_need_rights(spark):
    profiles = spark.createDataFrame([{"user_id": 1, "email": "Owner@firm.example"}], TABLE_SCHEMAS["profiles"])
    shares = [{"shared_by_id": 1, "shared_with_email": "ed@firm.example", "allow_edit": True},
              {"shared_by_id": 1, "shared_with_email": "vi@firm.example", "allow_edit": None}]
    rows = [{"workflow_id": i, "owner_id": None if i == 8 else 1, "title": f"t{i}", "is_system": i == 7, "shares": shares} for i in range(1, 10)]
    flows = spark.createDataFrame(rows, WORKFLOW_SCHEMAS["workflows"])
    asked = spark.createDataFrame([
        (1, "edit", None, "ED@firm.example ", "new", None), (2, "edit", None, "vi@firm.example", "new", None), (3, "delete", 1, None, None, None),
        (4, "delete", None, "ed@firm.example", None, None), (5, "share", 1, None, None, [" VI@firm.example", "new@firm.example", "new@firm.example"]),
        (6, "share", 1, None, None, ["x@firm.example", "owner@firm.example"]), (7, "edit", 1, None, "new", None), (8, "edit", 1, None, "new", None)],
        "workflow_id long, op string, requested_by long, requested_email string, title string, emails array<string>").selectExpr(
        "*", "'Tax' as practice", "true as allow_edit", "timestamp'2026-01-01' as at")
    merged, refused = changes.apply_workflow_changes(flows, profiles, asked)
    assert {r.workflow_id for r in refused.collect()} == {2, 4, 6, 7, 8}
    got = {r.workflow_id: r for r in changes.workflow_rights(merged).collect()}
    assert sorted(got) == [1, 2, 4, 5, 6, 7, 8, 9]
    assert (got[1].title, got[1].practice, got[2].title, got[7].practice) == ("new", "Tax", "t2", None)
    assert (got[5].editors, got[5].viewers) == (["ed@firm.example", "new@firm.example", "vi@firm.example"], [])
    assert (got[6].editors, got[6].viewers) == (["ed@firm.example"], ["vi@firm.example"])
    again, _ = changes.apply_workflow_changes(merged, profiles, asked)
    assert sorted(map(str, again.collect())) == sorted(map(str, merged.collect()))
