import pytest

from resow.storage import scratch
from tests.compare import explain_plan


@pytest.fixture
def staged_plans(monkeypatch) -> list[str]:
    """Capture the query plan of every intermediate table written during the test."""
    plans, original_write = [], scratch._written

    def capture_plan_and_write(rows, path):
        plans.append(explain_plan(rows))
        return original_write(rows, path)

    monkeypatch.setattr(scratch, "_written", capture_plan_and_write)
    return plans
