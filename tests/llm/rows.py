"""Small made-up documents: words drawn from a short vocabulary, with odd rows among them."""

import random

DOCUMENTS = "doc_id long, text string, source string, lang string, extra string"


def sentence(rng, count):
    return " ".join("".join(rng.choice("abcdeéßя") for _ in range(rng.randint(1, 5))) for _ in range(count))


def odd_documents(seed=3):
    """Nulls in every column, empty and blank texts, ties, repeated rows, repeated ids and one long text."""
    rng = random.Random(seed)
    base = [sentence(rng, rng.randint(12, 60)) for _ in range(12)]
    shared = "  This very same line stands in a great many documents.  "
    rows = [(i, base[i % 12] + f"\n{shared}\n" + sentence(rng, i % 7), f"s{i % 3}", "xx", "e") for i in range(30)]
    near = base[0].split(" ")
    rows += [(100 + i, " ".join([*near[:-1], str(i)]), "s0", None, None) for i in range(4)]
    rows += [(200, None, "s1", "xx", None), (201, "", None, "xx", "e"), (202, " \n\t", "s1", None, "e"),
             (203, "one", "s2", "xx", "e"), (204, sentence(rng, 30_000), "s2", "xx", "e"), (0, "other text", "s0", "xx", "e"),
             (205, "nbsp  ends   wide　\n <|endoftext|> x", "s1", "xx", "e")]
    return rows + [rows[3], rows[3], (None, "no id here", "s1", "xx", "e")]


def documents(spark, rows=None):
    return spark.createDataFrame(odd_documents() if rows is None else rows, DOCUMENTS)
