import pyarrow.parquet as pq
import pytest

from kerbside.llm import queries
from kerbside.llm.tokens import Vocabulary


@pytest.fixture(scope="session")
def corpus(data_root) -> str:
    """Return the path to the medium-sized sample dataset."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def corpus_texts(corpus) -> dict[int, str]:
    rows = pq.read_table(f"{corpus}/documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] for row in rows}


@pytest.fixture(scope="session")
def vocabulary(spark) -> Vocabulary:
    return queries.load_default_vocabulary(spark)


@pytest.fixture(scope="session")
def ids_of(vocabulary):
    """Return a function that encodes text directly with the tokenizer and appends the EOS ID."""
    tokenizer = vocabulary.tokenizer.value
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
