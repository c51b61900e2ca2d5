"""Small tables for the operator tests."""

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def documents(spark, rows):
    """``rows`` of (doc_id, text) or (doc_id, text, source) as a documents table."""
    full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "web", len(r[1] or "")) for r in rows]
    return spark.createDataFrame(full, DOCUMENTS)


def odd_documents(spark):
    """Null ids, texts and sources, empty, blank, repeated and very long texts, and a clashing column."""
    from pyspark.sql import functions as F
    rows = [(1, None), (None, "a text without an id"), (2, ""), (3, " \n\t "), (4, "one"), (4, "one"), (5, "one", None),
            (None, None, None), (6, "wörd " * 40_000), (7, "x" * 200_000), (8, "İß \x00 ​ 🎉 end")]
    return documents(spark, rows).withColumns({c: F.lit("clash") for c in (
        "id", "keep", "shards", "target", "offset", "fingerprint", "length", "root", "node", "size")})


def prose(number, words=120):
    """Made-up running text that differs for each number."""
    import random
    draw = random.Random(number)
    syllables = ["ta", "ri", "mo", "len", "sa", "vo", "ki", "dur", "pe", "no"]
    out = []
    for at in range(words):
        word = "".join(draw.choices(syllables, k=draw.randint(1, 4)))
        out.append(word.capitalize() if at % 12 == 0 else word + ("." if at % 12 == 11 else ""))
    return " ".join(out)
