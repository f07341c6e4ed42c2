import re
from collections.abc import Iterator

import pytest


@pytest.fixture
def only_sql(stored_plans: list[str]) -> Iterator[None]:
    """Fail the test if any captured write plan runs Python on the executors."""
    yield
    assert stored_plans and not re.search(
        "Python|Pandas|MapInArrow|GroupsInArrow", "".join(stored_plans)
    )
