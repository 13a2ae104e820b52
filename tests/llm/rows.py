"""Small tables made up for the tests, odd rows included."""

import random

WORDS = "river stone lamp green walk often table cloud seven bread quiet north paper glass winter song".split()


def sentence(seed: int, length: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ly", "er"]) for _ in range(length))


def documents(spark):
    """Copies, near copies, shared passages, a long text, repeated rows, and null, empty and blank texts."""
    base, passage = sentence(1, 200), sentence(2, 40)
    texts = [
        base, base, base.replace("river", "rivet", 1), sentence(3, 300), f"{sentence(4, 60)}\n{passage}\n{sentence(5, 60)}",
        f"{sentence(6, 50)} {passage} {sentence(7, 50)}", None, "", " \n\t ", "one", "one", "a\x1cb ÉCOLE Σ 日本 <|endoftext|>",
        "\n".join([sentence(8, 12)] * 3), sentence(9, 6000), "x " * 5000,
    ]
    rows = [(k, text, "clash") for k, text in enumerate(texts)] + [(3, texts[3], "clash"), (None, base, None)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, kept string")
