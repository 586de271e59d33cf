import pytest

from cartlake.llm.bpe import Tokenizer
from cartlake.llm.piece_lattice import Vocabulary
from cartlake.llm.queries import BPE_FILE, MULTILINGUAL_PIECES_FILE, vocabulary_path


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer(vocabulary_path(BPE_FILE))


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.from_rank_file(vocabulary_path(MULTILINGUAL_PIECES_FILE))
