import pytest

from tests.llm.corpora import make_edge_case_tables, write_corpus


@pytest.fixture(scope="session")
def sample_corpus(medium_shop: str) -> str:
    return medium_shop


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"), **make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))
