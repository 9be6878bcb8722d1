import pytest

from rankloom.llm import queries
from rankloom.llm.vocabulary import Vocabulary
from tests.llm.corpus import (
    make_edge_case_rows,
    make_text_df,
    with_conflicting_columns,
    write_corpus,
)


@pytest.fixture(scope="session")
def byte_vocabulary():
    return Vocabulary.load(queries.BYTE_VOCABULARY)


@pytest.fixture(scope="session")
def word_vocabulary():
    return Vocabulary.load(queries.WORD_VOCABULARY)


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_conflicting_columns(make_text_df(spark, make_edge_case_rows()))


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory):
    documents = [
        (*row, "en" if idx % 5 else None)
        for idx, row in enumerate(make_edge_case_rows())
    ]
    labels = [
        (18, 1, 0),
        (18, 1, 0),
        (4, None, 1),
        (5, 1, None),
        (None, 0, 0),
        (999, 0, 1),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), documents=documents, labels=labels
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("corpus"))
