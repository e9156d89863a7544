"""Questions answered from documents and grids, and workflow lists, on small made-up rows."""

from quire.operators import workflows
from quire.schemas import TABLE_SCHEMAS, WORKFLOW_SCHEMAS


def table(spark, name, rows):
    return spark.createDataFrame(rows, (TABLE_SCHEMAS | WORKFLOW_SCHEMAS)[name])


def test_workflow_lists(spark):
    profiles = table(spark, "profiles", [{"user_id": 1, "email": "a@example.com", "display_name": " Ann "}, {"user_id": 2, "email": "b@example.com"}])
    shares = [{"shared_by_id": 1, "shared_with_email": "B@example.com", "allow_edit": True}]
    flows = table(spark, "workflows", [
        {"workflow_id": 1, "title": "built in", "type": "tabular", "is_system": True, "shares": []},
        {"workflow_id": 2, "title": "mine", "type": "assistant", "prompt_md": "Sum up.", "owner_id": 1, "is_system": False, "shares": shares}])
    hidden = table(spark, "hidden_workflows", [{"hidden_id": 1, "user_id": 2, "workflow_id": 1}])
    got = workflows.workflow_catalog(flows, hidden, profiles).collect()
    assert {(r.user_id, r.workflow_id, r.source, r.can_edit, r.shared_by, r.prompt, r.priority) for r in got} == {
        (1, 1, "builtin", False, None, None, None), (1, 2, "own", True, None, "Sum up.", 1), (2, 2, "shared", True, "Ann", "Sum up.", 2)}
