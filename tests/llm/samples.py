"""Small documents made up for the tests, odd ones included."""

import random
import re

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, n_words string, removed string, kept string"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sample_texts(seed=1):
    rng = random.Random(seed)
    names = ["stone", "River", "été", "walks,", "under", "bright", "Canción", "a", "the", "of", "(moon)", "日本"]
    names += ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 9))) for _ in range(400)]
    prose = lambda n: "".join(rng.choice(names) + rng.choice([" ", " ", " ", "\n", "  ", " \t"]) for _ in range(n))
    passage = prose(60)
    texts = [None, "", " \n\t ", "one", "one two", "x " * 80, "tie\nline\ntie\nline", passage, prose(20_000)]
    texts += [prose(rng.randint(1, 150)) for _ in range(40)]
    texts += [prose(30) + passage + prose(30) for _ in range(4)]
    texts += [texts[12], texts[12], texts[15] + "end", passage + passage]
    return texts


def documents(spark, texts):
    """One row for each text, with columns whose names operators use themselves."""
    rows = [(i, t, "en", "s", len(t or ""), "mine", "mine", "mine") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS).repartition(3)
