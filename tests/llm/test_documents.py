import hashlib

from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tillroll.llm.documents import word_digest, words


def test_word_digest_uses_same_tokenization_as_words(spark):
    texts = ["no break\x1cnor\x85here", "\va\fb\r\nc\t", generate_text(1, 100_000)]
    docs = documents(spark, [*EDGE_CASE_ROWS, *enumerate(texts)])
    for tokens, digest in docs.select(words("text"), word_digest("text")).collect():
        assert tuple(digest) == (
            len(tokens),
            hashlib.sha256(" ".join(tokens).encode()).hexdigest(),
        )
