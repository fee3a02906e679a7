"""Small invented documents with odd rows among them."""

import random

WORDS = [f"w{i}x" for i in range(400)] + ["Édité", "STRASSE", "naïve", "x"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row_key string, shard int, n_words long"


def text(rng, n):
    return "".join(rng.choice(WORDS) + rng.choice([" ", " ", " ", "\n", "\t", "  "]) for _ in range(n))


def documents(seed=5):
    """``(doc_id, text)``: plain, copied, edited, empty, blank, null and very
    long texts, a repeated row and a row without an id."""
    rng = random.Random(seed)
    texts = [text(rng, rng.choice([1, 3, 12, 60, 150])) for _ in range(60)]
    base = text(rng, 200).split(" ")
    for i in range(40):  # a crowd of near copies
        copy = list(base)
        for _ in range(i % 7):
            copy[rng.randrange(len(copy))] = rng.choice(WORDS)
        texts.append(" ".join(copy))
    texts += [texts[0]] * 5 + ["", " \n\t ", None, None, "one", text(rng, 12000), "z" * 50000]
    # Made up: runs of white space, and a control string, that upset tokenizers.
    texts += ["a" + " " * 200000 + "b" + "\n" * 3000 + "c" + " \n" * 1500, " " * 5000 + "<|endoftext|>" + "\t" * 5000 + "<|endoftext|> x"]
    rows = list(enumerate(texts))
    return rows + [rows[3], (None, texts[5])]


def frame(spark, rows):
    """Documents with more columns, some named like the operators' own."""
    return spark.createDataFrame([(i, t, "en", "made-up", len(t or ""), "k", 1, 7) for i, t in rows], SCHEMA)
