"""Small document tables made up for the tests, odd rows included."""

import random

SHAPE = "doc_id long, text string, lang string, id long, label string"


def texts():
    """Invented texts: copies, near copies, shared lines and passages, white space, other scripts, a long one."""
    chance = random.Random(3)
    words = ["".join(chance.choices("abcdefghij", k=chance.randint(2, 8))) for _ in range(400)]
    prose = lambda n: " ".join(chance.choices(words, k=n))
    line = "Released to everyone, free of charge, by the people who wrote it."
    base, passage = prose(120), prose(30)
    near = base.split()
    near[60] = "changed"
    return [base, base, " ".join(near), base.upper(), None, "", " \n\t ", "word", "two words", prose(5000),
            *[f"{prose(40)}\n {line} \n{prose(10)}." for _ in range(7)], f"{prose(50)} {passage} {prose(9)}", f"{passage} {prose(60)}",
            "Größe, ÉTÉ 中文 \U0001F600 it's <|endoftext|> 12,5\r\n\x1f x" * 3, "same " * 60, "a\n\n\nb\n", "### &&& $$$ " * 20]


def documents(spark, rows=None):
    """The texts with ids from 0, null in other columns, and columns named as operators name theirs."""
    rows = texts() if rows is None else rows
    return spark.createDataFrame([(k, t, None if k % 3 else "en", None, "x") for k, t in enumerate(rows)], SHAPE)
