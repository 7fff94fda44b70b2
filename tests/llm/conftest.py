import pytest

from reviewloom.llm import corpus
from tests.llm.support import SESSION_FIXTURES


@pytest.fixture(scope="session")
def vocabulary():
    return corpus.load_vocabulary(corpus.TOKENIZER_FILE)


@pytest.fixture(params=SESSION_FIXTURES)
def session(request):
    """Run a test with both sessions: one that broadcasts small tables and one that uses the large-data plans."""
    return request.getfixturevalue(request.param)
