"""Small invented documents with odd rows, and plain Python versions of what the operators compute."""

import random

SCHEMA = "doc_id long, text string, source string, kept string, _row int"


def words(rng, n):
    return [rng.choice("abcdefgh") + rng.choice("xyzuvw") * rng.randint(1, 9) for _ in range(n)]


def documents():
    """Nulls, empty and very long texts, copies, near copies, shared passages and clashing column names."""
    rng = random.Random(7)
    base = [words(rng, n) for n in (3, 30, 60, 200, 200, 400)]
    passage = words(rng, 60)
    texts = [" ".join(w) for w in base] + [None, "", " \n\t ", "  " + "\n".join(base[3]) + " ", "x" * 50_000, "a b " * 3_000]
    for k in range(12):  # edited copies of one text
        copy = list(base[4])
        copy[10 * k] = "edited"
        texts.append(" ".join(copy))
    texts += [" ".join(words(rng, 50) + passage + words(rng, 50)) for _ in range(6)]
    texts += ["Été ça va bien <|endoftext|> don't 42!? İstanbul ΣΑΣ é", "\x1c!\x1d?   日本語 👍🏽"]
    rows = [(i, t, (None, "a", "b", "c")[i % 4], "x", i) for i, t in enumerate(texts)]
    return rows + [(None, "no id " * 30, "a", None, None)]


def template_pages(n, pairs, seed=""):
    """Made-up pages of one template: any two share 0.738 of their shingles, pages 2k and 2k + 1 of the first pairs 0.766."""
    texts = []
    for i in range(n):
        both = 2 if i < 2 * pairs else 0
        own = [f"{seed}p{i // 2}w{k}" if k < both else f"{seed}d{i}w{k}" for k in range(17)]
        texts.append(" ".join([f"t{k}" for k in range(100)] + own))
    return [(i * 7919 % 100_003, text, "a", None, i) for i, text in enumerate(texts)]


def frame(spark, rows=None):
    return spark.createDataFrame(documents() if rows is None else rows, SCHEMA)
