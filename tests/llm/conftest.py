"""Small made-up documents, odd ones among them, and helpers that state results by brute force."""

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = ("river stone amber quiet lantern meadow copper thistle harbour violet marble ember willow saffron "
         "cedar pebble orchid falcon granite juniper").split()


def prose(seed: int, n: int) -> str:
    """Made-up prose of ``n`` words with a full stop every nine."""
    out = []
    for _ in range(n):
        seed = (seed * 1103515245 + 12345) % (1 << 31)
        out.append(WORDS[seed >> 12 & 15] + WORDS[seed >> 18 & 15][:3])
    return " ".join(w + "." if i % 9 == 8 else w for i, w in enumerate(out))


@pytest.fixture(scope="session")
def texts():
    long = prose(99, 6000)
    shared = "This very line stands in several documents."
    return [(1, prose(1, 120) + "\n" + shared), (2, prose(2, 90) + "\n  " + shared.upper() + "\t"), (3, prose(1, 120) + "\n" + shared),
            (4, None), (5, ""), (6, " \n\n "), (7, long), (8, long + " end"), (9, "x" * 5000), (9, "x" * 5000),
            (10, "日本語 ▁ 🙂 é\x00\n" + shared), (None, prose(5, 60)), (12, "spam " * 80), (13, "a | b | c | d\n" * 30)]


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [(i, t, None if i == 4 else "en", None if i == 5 else "s", None) for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
