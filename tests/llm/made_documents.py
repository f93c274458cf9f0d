import random

import pytest


@pytest.fixture
def made_texts():
    """Invented documents with copies, near copies, nulls and odd characters, made up for the tests."""
    rng = random.Random(3)
    syllables = ["ka", "lo", "mi", "tu", "re", "so", "én", "ßa", "be", "ni"]
    vocabulary = ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(300)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 120))) for _ in range(80)]
    texts += texts[:10]
    for t in texts[10:30]:
        words = t.split()
        words[rng.randrange(len(words))] = "changed"
        texts.append("\n".join([" ".join(words).capitalize()]))
    return texts + [None, "", "  \n ", None, "One", "one", "ONE two", "x" * 5000, " wide space", "a\x00b a\x1cb"]
