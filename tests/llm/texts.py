"""Made-up texts for the tests of the text operators."""

import random


def sentence(rng: random.Random, words: int) -> str:
    text = " ".join("".join(rng.choice("aeioubdklmnrst") for _ in range(rng.randint(2, 7))) for _ in range(words))
    return text.capitalize() + "."


def prose(rng: random.Random, words: int) -> str:
    out = []
    while words > 0:
        n = min(words, rng.randint(5, 14))
        out.append(sentence(rng, n))
        words -= n
    return " ".join(out)


def edited(rng: random.Random, text: str, changes: int) -> str:
    """A copy of ``text`` with some words replaced."""
    words = text.split(" ")
    for _ in range(changes):
        words[rng.randrange(len(words))] = "x" + str(rng.randrange(10**6))
    return " ".join(words)
