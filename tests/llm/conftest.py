import pytest


@pytest.fixture(scope="session")
def documents(sample) -> list[tuple]:
    """Return the sample corpus as (doc_id, text) tuples."""
    return list(
        sample.table("documents")[["doc_id", "text"]].itertuples(index=False, name=None)
    )
