"""Small tables of documents that the tests build themselves; all texts are made up."""

from __future__ import annotations

import random

import pytest

WORDS = {
    "en": "the and house river walks quickly through green fields while people watch birds above".split(),
    "de": "der und haus fluss geht schnell durch grüne felder während leute vögel über schauen".split(),
}


def prose(seed: int, count: int, lang: str = "en") -> str:
    chosen = random.Random(seed)
    return " ".join(chosen.choice(WORDS[lang]) + str(chosen.randrange(30)) * chosen.randrange(2) for _ in range(count))


@pytest.fixture(scope="session")
def docs(spark):
    """doc_id, text and columns whose names operators also use."""

    def build(texts, **more):
        rows = [(i, t, "x", 7) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, id string, score int")

    return build
