import random

import pytest

SCHEMA = "doc_id long, text string, lang string, node string, id string"


@pytest.fixture(scope="session")
def texts():
    """Made-up documents: copies, edited copies, shared lines, and odd rows (null, blank, one word, very long, repeated)."""
    draw = random.Random(5)
    vocabulary = ["the", "of", "and", "to"] + ["".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 7))) for _ in range(300)]

    def line(n):
        return " ".join(draw.choice(vocabulary) for _ in range(n))

    rows = []
    for i in range(60):
        rows.append((i, "\n".join(line(draw.randint(3, 40)) for _ in range(draw.randint(1, 5)))))
    for i in range(60, 90):  # edited copies of a few documents
        words = rows[i % 7][1].split(" ")
        words[draw.randrange(len(words))] = "edited"
        rows.append((i, " ".join(words)))
    for i in range(90, 100):  # a shared passage within other text
        rows.append((i, line(12) + "\n" + rows[11][1] + "\n" + line(9)))
    rows += [(100, None), (101, ""), (102, " \n\t "), (103, "word"), (104, "Word"), (105, "two words"), (106, " ".join([line(1000)] * 30))]
    rows += [rows[3], rows[3], (7, line(25)), (None, line(25)), (None, rows[5][1]), (None, None), (110, rows[5][1].upper()), (111, "é" * 50 + " \U0001f600 ▁x y")]
    return rows


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts as a table whose other columns have names that the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", "a", None) for i, t in texts], SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
